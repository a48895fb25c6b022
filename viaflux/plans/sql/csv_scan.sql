-- Good landed lines parsed into the sixteen raw columns.
WITH cleaned AS (
    SELECT path, line_no, line,
           CASE WHEN ends_with(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS clean
    FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
          FROM extract_lines)
),
fielded AS (
    SELECT *, string_split(clean, ',') AS f FROM cleaned
),
judged AS (
    SELECT *, CAST(len(f) AS INTEGER) AS n_fields,
           CASE
               WHEN clean = '' THEN 'empty'
               WHEN len(f) NOT IN (15, 16) THEN 'field_count'
               WHEN NOT (coalesce(f[1] = '' OR regexp_full_match(f[1], '-?[0-9]+'), true) AND coalesce(f[2] = '' OR regexp_full_match(f[2], '-?[0-9]+'), true) AND coalesce(f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+'), true) AND coalesce(f[7] = '' OR regexp_full_match(f[7], '-?[0-9]+'), true) AND coalesce(f[8] = '' OR regexp_full_match(f[8], '-?[0-9]+'), true) AND coalesce(f[9] = '' OR regexp_full_match(f[9], '-?[0-9]+'), true) AND coalesce(f[10] = '' OR regexp_full_match(f[10], '-?[0-9]+'), true) AND coalesce(f[11] = '' OR regexp_full_match(f[11], '-?[0-9]+'), true) AND coalesce(f[12] = '' OR regexp_full_match(f[12], '-?[0-9]+'), true) AND coalesce(f[15] = '' OR regexp_full_match(f[15], '-?[0-9]+'), true) AND coalesce(f[16] = '' OR regexp_full_match(f[16], '-?[0-9]+'), true)) THEN 'not_integer'
           END AS reason
    FROM fielded
),
good AS (
    SELECT path, line_no,
           CAST(nullif(f[1], '') AS BIGINT) AS N_Message,
           CAST(nullif(f[2], '') AS BIGINT) AS N_Station,
           CAST(nullif(f[3], '') AS BIGINT) AS N_Lane,
           nullif(f[4], '') AS D_Date,
           nullif(f[5], '') AS T_Time,
           nullif(f[6], '') AS Sz_Key,
           CAST(nullif(f[7], '') AS BIGINT) AS N_Source,
           CAST(nullif(f[8], '') AS BIGINT) AS N_Destination,
           CAST(nullif(f[9], '') AS BIGINT) AS N_Payment,
           CAST(nullif(f[10], '') AS BIGINT) AS N_Obu_Entry_Ok,
           CAST(nullif(f[11], '') AS BIGINT) AS N_Obu_Payment,
           CAST(nullif(f[12], '') AS BIGINT) AS N_Obu_Entry_Station,
           nullif(f[13], '') AS D_Obu_Entry_Date,
           nullif(f[14], '') AS T_Obu_Entry_Time,
           CAST(nullif(f[15], '') AS BIGINT) AS N_Obu_Entry_Lane,
           CAST(nullif(f[16], '') AS BIGINT) AS Travel_Time_Second
    FROM judged
    WHERE reason IS NULL
)
SELECT * FROM good
