WITH pages AS (
    SELECT payload_id, if(json_valid(payload), payload, NULL) AS page FROM source_payloads WHERE source_kind = 'quotes'
), lists AS (
    SELECT payload_id, json_extract_string(page, '$.history.columns[*]') AS header,
        json_extract(page, '$.history.data[*]') AS data_rows
    FROM pages
), cells AS (
    SELECT payload_id, header, generate_subscripts(data_rows, 1) AS place,
        json_extract_string(unnest(data_rows), '$[*]') AS cell
    FROM lists
), quotes AS (
    SELECT cell[list_position(header, 'TRADEDATE')] AS written,
        try_cast(cell[list_position(header, 'CLOSE')] AS DOUBLE) AS price
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY written ORDER BY payload_id DESC, place DESC) = 1
)
SELECT value_date, if(isfinite(price), price, 0) AS "close", coalesce(isfinite(price), false) AS quoted
FROM (SELECT DATE '2017-01-01' + range::INT AS value_date FROM range(1826))
LEFT JOIN quotes ON written = value_date::VARCHAR
