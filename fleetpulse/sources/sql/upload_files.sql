-- Every upload with what its name says, its non-empty lines and its header names.
SELECT object_key, string_split(object_key, '/')[-1] AS base_name,
    CASE WHEN starts_with(base_name, 'dados_') THEN 'dados'
        WHEN starts_with(base_name, 'processos_') THEN 'processos' ELSE 'other' END AS kind,
    try_strptime(regexp_extract(base_name, '\d\d_\d\d_\d{4}'), '%d_%m_%Y')::DATE AS file_date,
    file_lines, [trim(label, ' ') FOR label IN string_split(file_lines[1], ',')] AS header
FROM (
    SELECT object_key,
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
            AS file_lines
    FROM raw_files
)
