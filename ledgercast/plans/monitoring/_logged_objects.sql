-- Each logged prediction with its features as JSON, null unless they are valid.
SELECT *,
    CASE WHEN json_valid(features) THEN features
        WHEN json_valid(replace(features, '''', '"')) THEN replace(features, '''', '"') END::JSON AS sent
FROM ({{_served}})
