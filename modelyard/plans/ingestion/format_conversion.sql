-- Every row, unchanged, once per format.
select unnest(['csv', 'parquet', 'json', 'orc']) as file_format, * from housing_blocks
