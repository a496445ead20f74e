WITH signalled AS (
    SELECT *, unnest(['rider', 'course', 'effort', 'trend', 'hill_pace']) AS signal,
        unnest([
            rider_kind, concat(basho, course), coalesce(effort, ashiiro), trend,
            if(hill, ['faster', 'even', 'slower'][2 + sign(round(r1, 1) - round(r3 - r1, 1))], NULL)
        ]) AS value
    FROM finisher WHERE slot IS NOT NULL
)
SELECT signal, if(value != '', value, '-') AS signal_value,
    count(*) AS starts, count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS top3,
    avg(matched_win) / 100 AS win_return, avg(matched_place) / 100 AS place_return
FROM signalled GROUP BY ALL
