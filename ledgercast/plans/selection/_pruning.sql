-- Play the numbered table meetings in order; per scope, the losers and whom each first lost to.
WITH RECURSIVE play AS (
    SELECT DISTINCT scope, 0::BIGINT AS step, []::BIGINT[] AS losers, []::BIGINT[] AS winners FROM meetings
    UNION ALL
    SELECT scope, step, if(held, losers || [loser], losers), if(held, winners || [a + b - loser], winners)
    FROM (
        SELECT m.*, losers, winners,
            NOT list_contains(losers, b) AND coalesce(winners[list_position(losers, a)] > a, true) AS held
        FROM play JOIN meetings m ON m.scope = play.scope AND m.step = play.step + 1
    )
)
SELECT scope, arg_max(losers, step) AS losers, arg_max(winners, step) AS winners FROM play GROUP BY scope
