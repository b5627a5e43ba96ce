-- uses: occupation_group_outlook
SELECT * FROM occupation_group_outlook
