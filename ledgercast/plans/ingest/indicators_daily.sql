WITH lists AS (
    SELECT payload_id, topic, json_extract(if(json_valid(payload), payload, NULL), '$[1][*]') AS records
    FROM source_payloads
    WHERE source_kind = 'indicator'
), records AS (
    SELECT payload_id, topic, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM lists
), winners AS (
    SELECT topic, try_cast(record ->> 'date' AS INT) AS of_year, try_cast(record ->> 'value' AS DOUBLE) AS amount
    FROM records
    WHERE amount IS NOT NULL AND json_type(record -> 'value') <> 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY topic, of_year ORDER BY payload_id DESC, place) = 1
)
SELECT value_date,
    max(amount) FILTER (topic = 'digitalization_level') AS digitalization_level,
    max(amount) FILTER (topic = 'age_0_14') AS age_0_14,
    max(amount) FILTER (topic = 'age_15_64') AS age_15_64,
    max(amount) FILTER (topic = 'age_65_plus') AS age_65_plus,
    max(amount) FILTER (topic = 'population_density') AS population_density,
    max(amount) FILTER (topic = 'consumer_confidence_index') AS consumer_confidence_index,
    max(amount) FILTER (topic = 'gdp_per_capita') AS gdp_per_capita,
    max(amount) FILTER (topic = 'unemployment_rate') AS unemployment_rate,
    max(amount) FILTER (topic = 'exports') - max(amount) FILTER (topic = 'imports') AS trade_balance,
    max(amount) FILTER (topic = 'inflation_rate') AS inflation_rate,
    max(amount) FILTER (topic = 'migration_balance') AS migration_balance
FROM (SELECT DATE '2017-01-01' + range::INT AS value_date FROM range(1826))
LEFT JOIN winners ON of_year = year(value_date)
GROUP BY value_date
