-- uses: layoff_feed_load
SELECT * FROM layoff_feed_load
