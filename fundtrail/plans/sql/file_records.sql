-- The eleven known fields of each data record of a well-formed file.
WITH records AS (
    SELECT file_id, etf_code, date_of_pull, header, unnest(data) AS fields,
           generate_subscripts(data, 1)::INT AS source_row
    FROM ${opened_files} WHERE NOT malformed
)
SELECT file_id, etf_code, date_of_pull, source_row,
       list_contains(header, 'Weight (%)') AS has_weight,
       len(list_intersect(header, known)) AS present,
       list_transform(list_transform(known, lambda h: fields[list_position(header, h)]),
                      lambda t: CASE WHEN NOT list_contains(missing, t) THEN t END) AS texts
FROM records, ${text_rules}
