-- uses: series_outages
SELECT * FROM series_outages
