-- Block events from blocklist lines: trim U+0000..U+0020, delete commas and spaces, drop empty ids.
SELECT file, line_no, product_id, json_object('product_id', product_id)::VARCHAR AS value
FROM (
  SELECT file, line_no,
         replace(replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',', ''), ' ', '') AS product_id
  FROM blocklist_lines
)
WHERE product_id <> ''
