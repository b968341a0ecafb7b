-- Bronze: one typed event per non-blank line; all null if the line is not one whole JSON object.
-- from_json stops after the first value, so the line is put in an array before a seal, which the
-- parser reaches only if the line is well-formed to its very end.
WITH parsed AS (
    SELECT string(xxhash64(raw_line)) AS seal, from_json(
        '[' || raw_line || ',{"operation":"' || seal || '"}]',
        'ARRAY<STRUCT<customer_id STRING, first_name STRING, last_name STRING, email STRING,
                      city STRING, state STRING, operation STRING, sequence_num STRING>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ) AS elements
    FROM STREAM(IDENTIFIER(:landing))
    WHERE raw_line RLIKE r'\S'
),
events AS (
    SELECT if(get(elements, 1).operation = seal, elements[0], NULL) AS event FROM parsed
)
SELECT
    event.* EXCEPT (sequence_num),
    try_cast(regexp_substr(event.sequence_num, r'\A-?[0-9]+\z') AS BIGINT) AS sequence_num
FROM events
