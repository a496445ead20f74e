SELECT horse AS horse_a, rival AS horse_b, count(*) AS meetings, count(*) FILTER (points = 1) AS a_ahead,
    count(*) FILTER (points = 0) AS b_ahead, count(*) FILTER (points = 0.5) AS dead_heats,
    min(race_code) AS first_race, max(race_code) AS last_race
FROM $query(analytics/race_duels) WHERE horse < rival GROUP BY ALL HAVING meetings >= 2
