WITH used AS (SELECT *, count(*) OVER (PARTITION BY race_code, bet) AS slots FROM paying_slot WHERE number >= 1),
result AS (
    SELECT race_code_uma[:16] AS race_code, race_code_uma[17:] AS suffix, $integer(suffix) AS number,
        $integer(kakutei_chakujun) AS finish, $integer(tansho_odds) AS odds
    FROM runner_results
),
checked AS (
    SELECT race_code, bet, number, amount, CASE
        WHEN suffix IS NULL THEN 1
        WHEN (finish BETWEEN 1 AND if(bet = 'win', 1, 3)) IS NOT TRUE THEN 2
        WHEN amount IS NULL THEN 3
        WHEN bet = 'win' AND slots = 1 AND amount != 10 * odds THEN 4 END AS rule
    FROM used LEFT JOIN result USING (race_code, number)
    UNION ALL
    SELECT race_code, bet, number, NULL, 5
    FROM (SELECT *, unnest(['win', 'place']) AS bet FROM result WHERE finish = 1)
    SEMI JOIN race_results USING (race_code) ANTI JOIN used USING (race_code, bet, number)
)
SELECT race_code, bet, number AS umaban,
    ['no_result', 'wrong_finish', 'bad_amount', 'odds_mismatch', 'unpaid'][min(rule)] AS problem, amount
FROM checked WHERE rule IS NOT NULL GROUP BY ALL
