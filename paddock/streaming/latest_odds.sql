SELECT DISTINCT ON (race_uma_code) * FROM snapshot
ORDER BY announced_at DESC NULLS LAST, odds NULLS LAST, popularity NULLS LAST
