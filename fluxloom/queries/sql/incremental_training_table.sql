-- uses: training_table
SELECT * FROM training_table
