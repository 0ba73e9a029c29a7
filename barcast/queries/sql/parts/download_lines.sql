SELECT * EXCLUDE (data_lines), generate_subscripts(data_lines, 1) AS line_no,
       string_split(unnest(data_lines), ',') AS cells
FROM {split_downloads}
