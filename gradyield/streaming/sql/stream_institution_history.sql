-- uses: institution_snapshot
SELECT * FROM institution_snapshot
