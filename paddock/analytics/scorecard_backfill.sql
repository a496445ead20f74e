WITH counted AS (
    SELECT *, year(post_time) < as_of_year AS past
    FROM scored_finisher JOIN (SELECT DISTINCT year(post_time) AS as_of_year FROM scored_finisher)
        ON year(post_time) BETWEEN as_of_year - 3 AND as_of_year
)
SELECT as_of_year, chokyoshi_code, chokyo_kijosha, surface,
    count(*) FILTER (past) AS starts, count(*) FILTER (past AND finish = 1) AS wins,
    count(*) FILTER (past AND finish <= 3) AS top3, sum(if(past, matched_win, 0))::BIGINT AS win_payout,
    count(*) FILTER (NOT past) AS next_starts, count(*) FILTER (NOT past AND finish = 1) AS next_wins,
    sum(if(past, 0, matched_win))::BIGINT AS next_win_payout
FROM counted GROUP BY ALL HAVING starts > 0
