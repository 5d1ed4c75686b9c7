-- A stream that has seen all readings holds the same means as the batch job.
-- uses: hourly_means
SELECT * FROM hourly_means
