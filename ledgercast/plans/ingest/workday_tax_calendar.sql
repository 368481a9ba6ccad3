WITH years AS (
    SELECT try_cast(topic || '-01-01' AS DATE) AS new_year, payload
    FROM source_payloads
    WHERE source_kind = 'workdays' AND regexp_full_match(topic, '\d{4}')
        AND length(payload) = dayofyear(try_cast(topic || '-12-31' AS DATE))
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY payload_id DESC) = 1
), codes AS (
    SELECT new_year + unnest(range(length(payload)))::INT AS value_date, unnest(string_split(payload, '')) AS code
    FROM years
), due AS (
    SELECT value_date, code, coalesce(flatten(list(tax_types)), []) AS taxes
    FROM codes LEFT JOIN tax_calendar ON due_date = value_date
    GROUP BY value_date, code
)
SELECT value_date, if(code = '0', 'working', 'day_off') AS day_type, (code = '0')::INT AS is_working_day,
    list_contains(taxes, 'vat')::INT AS vat,
    list_contains(taxes, 'income_tax')::INT AS income_tax,
    list_contains(taxes, 'social_contributions')::INT AS social_contributions,
    list_contains(taxes, 'excise')::INT AS excise,
    list_contains(taxes, 'property_tax')::INT AS property_tax,
    list_contains(taxes, 'transport_tax')::INT AS transport_tax,
    list_contains(taxes, 'land_tax')::INT AS land_tax,
    list_contains(taxes, 'profit_tax')::INT AS profit_tax
FROM due
