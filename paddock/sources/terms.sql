-- The terms that all statements share, as a list of common table expressions.
labels AS (
    SELECT
        MAP {'08': '01', '09': '02', '06': '03', '07': '04', '04': '05',
             '05': '06', '02': '07', '00': '08', '01': '09', '03': '10'} AS venue_codes,
        MAP {'08': '札幌', '09': '函館', '06': '福島', '07': '新潟', '04': '東京',
             '05': '中山', '02': '中京', '00': '京都', '01': '阪神', '03': '小倉'} AS venue_names,
        MAP {'00001': '新馬', '00002': '未出走', '00003': '未勝利', '05000': '1勝クラス',
             '10000': '2勝クラス', '16000': '3勝クラス', '00004': 'オープン'} AS classes,
        MAP {'00001': 1, '00002': 1, '00003': 1, '05000': 2, '10000': 3, '16000': 4, '00004': 5} AS levels,
        MAP {'0': 'H', '1': 'M', '2': 'S'} AS paces,
        MAP {'1': '一変(↑)', '2': '平行(→)', '3': '下降(↓)', '4': '良化(／)', '5': '下降気味(＼)'} AS trends,
        MAP {'馬ナリ': '馬なり', '一 杯': '一杯', '強 め': '強め', '強目': '強め', '末強目': '末強め',
             '直強目': '直強め', '不 明': '不明', '不　明': '不明', 'Ｇ前追': 'G前追', '楽 走': '楽走'} AS respelled,
        ['馬なり', '一杯', '強め', '末強め', '直強め', '叩一杯', '稍一杯', '末一杯', '直一杯', 'バテる', '不明',
         '向正面', 'ササる', '稍強め', '止める', 'バカ付', '引掛る', '末抑え', '直抑え', '外逃げ', 'ヨレる'] AS efforts
),
card AS (
    SELECT
        c.* EXCLUDE (clock),
        kaisai_nengappi || venue_codes[keibajo_code] || kaisai_kaiji || kaisai_nichiji || race_num AS race_code_jvd,
        CASE WHEN clock < 2400 AND clock % 100 < 60
            THEN race_day + to_minutes(clock // 100 * 60 + clock % 100) END AS post_time,
        CASE WHEN distance < 1400 THEN '短距離' WHEN distance < 1700 THEN 'マイル'
            WHEN distance < 2100 THEN '中距離' WHEN distance >= 2100 THEN '長距離' END AS distance_band,
        classes[kyoso_joken_kubun] AS class_label,
        levels[kyoso_joken_kubun] AS class_level
    FROM (
        SELECT *, $date(kaisai_nengappi) AS race_day, $integer(kyori) AS distance,
            try_cast(regexp_extract(replace(hasso_jikoku, ':', ''), '^[0-9]{3,4}$') AS BIGINT) AS clock
        FROM race_cards
    ) c, labels
),
payout_slot AS (
    SELECT race_code, bet, slot, number_text, amount_text,
        $integer(number_text) AS number, $integer(amount_text) AS amount
    FROM (
        SELECT race_code, 'win' AS bet, unnest(range(1, 4)) AS slot,
            unnest(list_value(*COLUMNS('tansho._umaban'))) AS number_text,
            unnest(list_value(*COLUMNS('tansho._haraimodoshikin'))) AS amount_text
        FROM race_results
        UNION ALL
        SELECT race_code, 'place', unnest(range(1, 6)),
            unnest(list_value(*COLUMNS('fukusho._umaban'))),
            unnest(list_value(*COLUMNS('fukusho._haraimodoshikin')))
        FROM race_results
    )
),
paying_slot AS (
    SELECT DISTINCT ON (race_code, bet, number) * FROM payout_slot WHERE number IS NOT NULL ORDER BY slot
),
slot_fields AS (
    SELECT race_code_uma, 1::BIGINT AS slot, COLUMNS('chokyo1_(.+)') AS '\1' FROM race_entries
    UNION ALL SELECT race_code_uma, 2, COLUMNS('chokyo2_(.+)') FROM race_entries
    UNION ALL SELECT race_code_uma, 3, COLUMNS('chokyo3_(.+)') FROM race_entries
),
workout AS (
    SELECT
        s.*,
        $date(nengappi) AS workout_date,
        $decimal("8f") AS r8, $decimal("7f") AS r7, $decimal("6f") AS r6, $decimal("5f") AS r5,
        $decimal("4f") AS r4, $decimal("3f") AS r3, $decimal("1f") AS r1,
        (course = '坂') IS TRUE AS hill,
        (basho = 'プール') IS TRUE AS pool,
        (basho = '栗東' AND course = 'CW' OR basho = '美南' AND course = 'Ｗ') IS TRUE AS wood,
        if(kijosha NOT IN ('助手', '調教師', '見習', '厩舎'), '騎手', kijosha) AS rider_kind,
        CASE WHEN hill THEN '坂路' WHEN course IN ('Ｐ', 'P') THEN 'ポリトラック'
            WHEN pool THEN 'プール' ELSE 'コース' END AS course_kind,
        if(hill OR pool, try_cast(regexp_replace("6f", '[^0-9]', '', 'g') AS BIGINT), NULL) AS repeats,
        if(regexp_full_match(ichidori, '[1-9]'), translate(ichidori, '123456789', '①②③④⑤⑥⑦⑧⑨'), NULL) AS lane,
        if(list_contains(efforts, ashiiro), ashiiro, respelled[ashiiro]) AS effort,
        trends[yajirushi] AS trend
    FROM slot_fields s, labels
),
forecast AS (
    SELECT DISTINCT ON (race_uma_code) race_uma_code AS race_code_uma,
        $integer(yosou_tan_ninki) AS forecast_rank, $decimal(yosou_tan_odds) AS forecast_price
    FROM forecast_odds ORDER BY forecast_rank NULLS LAST, forecast_price NULLS LAST
),
snapshot AS (
    SELECT race_uma_code, happyo_tsukihi_jifun AS announced_at,
        $decimal(tansho_odds) AS odds, $integer(tansho_ninkijun) AS popularity
    FROM live_odds
),
quote AS (
    SELECT race_uma_code, announced_at, min(odds) AS odds
    FROM snapshot WHERE odds >= 1 AND announced_at IS NOT NULL GROUP BY ALL
),
-- Every entry with its card, results, forecast and main workout.
runner AS (
    SELECT
        e.*, r.* EXCLUDE (race_code_uma), w.* EXCLUDE (race_code_uma), f.forecast_rank, f.forecast_price,
        e.ketto_toroku_bango AS horse,
        $date(e.kaisai_nengappi) AS race_day,
        e.kaisai_nengappi || venue_codes[e.keibajo_code] || e.kaisai_kaiji || e.kaisai_nichiji || e.race_num
            || e.umaban AS race_code_uma_jvd,
        nullif(regexp_extract(e.chokyo_awase, '^([^\n]+?)に', 1), '') AS partner_name,
        c.post_time, c.distance, c.distance_band, c.class_label, c.class_level, c.heichi_shogai_kubun,
        (c.post_time - INTERVAL 9 HOUR) AT TIME ZONE 'UTC' AS off_at,
        $integer(c.toroku_tosu) AS field_size,
        MAP {'0': 'ダ', '1': '芝'}[g.track_code1_dirtsiba] AS surface, g.babajotai_code, paces[g.pace] AS pace_label,
        $integer(r.kakutei_chakujun) AS finish,
        $decimal(r.tansho_odds) / 10 AS final_odds,
        CASE WHEN regexp_full_match(r.soha_time, '[0-9]{4}') AND r.soha_time != '0000'
            THEN 600 * r.soha_time[1]::BIGINT + r.soha_time[2:]::BIGINT END AS time_tenths,
        coalesce(win.amount, 0) AS matched_win, coalesce(place.amount, 0) AS matched_place,
        regexp_replace(w.kijosha, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            = regexp_replace(e.kishumei_ryakusho, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS jockey_rode
    FROM labels, (SELECT *, race_code_uma[:16] AS race_code, $integer(umaban) AS number FROM race_entries) e
    LEFT JOIN card c ON c.race_code = e.race_code
    LEFT JOIN race_results g ON g.race_code = e.race_code
    LEFT JOIN runner_results r ON r.race_code_uma = e.race_code_uma
    LEFT JOIN forecast f ON f.race_code_uma = e.race_code_uma
    LEFT JOIN (SELECT DISTINCT ON (race_code_uma) * FROM workout WHERE flag = '1' ORDER BY slot) w
        ON w.race_code_uma = e.race_code_uma
    LEFT JOIN (FROM paying_slot WHERE bet = 'win') win ON win.race_code = e.race_code AND win.number = e.number
    LEFT JOIN (FROM paying_slot WHERE bet = 'place') place
        ON place.race_code = e.race_code AND place.number = e.number
),
finisher AS (FROM runner WHERE finish >= 1),
scored_finisher AS (
    SELECT * REPLACE (if(race_code_uma_jvd IS NULL, NULL, surface) AS surface), kijosha AS chokyo_kijosha
    FROM finisher WHERE post_time IS NOT NULL AND chokyoshimei IS NOT NULL AND kijosha IS NOT NULL
),
winning_card AS (SELECT DISTINCT ON (race_code) * FROM card_updates ORDER BY issued_at DESC, update_id DESC),
winning_entry AS (SELECT DISTINCT ON (race_code_uma) * FROM entry_updates ORDER BY issued_at DESC, update_id DESC),
winning_result AS (SELECT DISTINCT ON (race_code_uma) * FROM result_updates ORDER BY issued_at DESC, update_id DESC),
merged_cards AS (
    SELECT * EXCLUDE (update_id, issued_at, received_at) FROM winning_card
    UNION ALL BY NAME FROM race_cards ANTI JOIN card_updates USING (race_code)
),
merged_entries AS (
    SELECT * EXCLUDE (update_id, issued_at, received_at) FROM winning_entry
    UNION ALL BY NAME FROM race_entries ANTI JOIN entry_updates USING (race_code_uma)
),
merged_results AS (
    SELECT * EXCLUDE (update_id, issued_at, received_at) FROM winning_result
    UNION ALL BY NAME FROM runner_results ANTI JOIN result_updates USING (race_code_uma)
),
table_write AS (
    SELECT DISTINCT log_id, logged_at, job_kind, target.dataset_id AS dataset, target.table_id AS table_name
    FROM (
        SELECT *, 'load' AS job_kind, load_target AS target FROM job_log WHERE load_output_bytes > 0
        UNION ALL SELECT *, 'query', query_target FROM job_log
    )
    WHERE resource_type = 'bigquery_resource' AND method_name = 'jobservice.jobcompleted'
),
relevant_event AS (
    SELECT DISTINCT ON (log_id) * EXCLUDE (dataset) FROM table_write
    WHERE dataset = 'racing_feed'
        AND table_name IN ('race_cards', 'race_entries', 'pedigrees', 'race_results', 'runner_results')
    ORDER BY job_kind
)
