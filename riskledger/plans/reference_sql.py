"""Reference SQL (DuckDB dialect) stating what the cleaning, scoring and report jobs return.

Each constant is a complete query over the tables registered as views under
their names (``txn_landed``, ``cleaned_store``, ``file_events``). The tests
run them in DuckDB and compare with the Spark jobs. They restate the rules
independently: plain windows, no skew handling, one sort per report.
"""

from __future__ import annotations

_RISKY = "('NG', 'RU', 'BR', 'KP')"

# Landed rows with amount, timestamp and label coerced from text.
_COERCED = r"""
coerced AS (
  SELECT transaction_id, user_id,
         CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
              THEN try_cast(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS "timestamp",
         CASE WHEN regexp_replace(amount, '^\s+|\s+$', '', 'g') = 'NaN' THEN 'NaN'::DOUBLE
              WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount,
         currency, merchant, merchant_category, transaction_country, user_home_country,
         card_last4, ip_address, device_id,
         CASE WHEN lower(regexp_replace(is_fraud_label, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true
              WHEN lower(regexp_replace(is_fraud_label, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false
         END AS is_fraud_label,
         file_path, CAST(upload_ts AS TIMESTAMP) AS upload_ts
  FROM txn_landed
)"""

_COMPLETE = """
complete AS (
  SELECT * FROM coerced
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
)"""

_SURVIVOR_ORDER = """
  ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST,
           merchant ASC NULLS LAST, merchant_category ASC NULLS LAST, transaction_country ASC NULLS LAST,
           user_home_country ASC NULLS LAST, card_last4 ASC NULLS LAST, ip_address ASC NULLS LAST,
           device_id ASC NULLS LAST, is_fraud_label ASC NULLS LAST"""

_RECORD = """transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category,
         transaction_country, user_home_country, card_last4, ip_address, device_id, is_fraud_label"""

_DEDUPED = f"""
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id {_SURVIVOR_ORDER},
                                 file_path ASC NULLS LAST, upload_ts ASC NULLS LAST) AS rn
    FROM complete) WHERE rn = 1
)"""

_CLEANED = f"""
cleaned AS (
  SELECT {_RECORD},
         CAST("timestamp" AS DATE) AS date_partition, CAST(hour("timestamp") AS INTEGER) AS hour_partition
  FROM deduped
)"""


def _scored_from(source: str) -> str:
    return f"""
windowed AS (
  SELECT *,
         count(*) OVER (PARTITION BY user_id, date_partition ORDER BY epoch_us("timestamp") // 1000000
                        RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS txn_count_10min,
         least(row_number() OVER (PARTITION BY user_id, merchant, date_partition
                                  ORDER BY "timestamp", transaction_id), 6) AS merchant_repeat_count
  FROM {source} WHERE date_partition IS NOT NULL
),
flagged AS (
  SELECT *,
         (transaction_country <> user_home_country) AND transaction_country IN {_RISKY} AS flag_geo_anomaly,
         amount > 3000 AS flag_high_amount,
         txn_count_10min > 5 AS flag_velocity,
         merchant_repeat_count > 3 AND amount > 500 AS flag_merchant_abuse
  FROM windowed
),
scored AS (
  SELECT {_RECORD}, date_partition, hour_partition,
         flag_geo_anomaly, flag_high_amount, CAST(txn_count_10min AS BIGINT) AS txn_count_10min, flag_velocity,
         CAST(merchant_repeat_count AS BIGINT) AS merchant_repeat_count, flag_merchant_abuse,
         CAST(CAST(flag_geo_anomaly AS INTEGER) * 40 + CAST(flag_high_amount AS INTEGER) * 30
              + CAST(flag_velocity AS INTEGER) * 20 + CAST(flag_merchant_abuse AS INTEGER) * 10 AS INTEGER) AS fraud_score,
         CAST(flag_geo_anomaly AS INTEGER) * 40 + CAST(flag_high_amount AS INTEGER) * 30
              + CAST(flag_velocity AS INTEGER) * 20 + CAST(flag_merchant_abuse AS INTEGER) * 10 >= 40 AS is_flagged_fraud
  FROM flagged
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_CLEAN_CHAIN = _with(_COERCED, _COMPLETE, _DEDUPED, _CLEANED)
_SCORE_CHAIN = _with(_COERCED, _COMPLETE, _DEDUPED, _CLEANED, _scored_from("cleaned"))


def _money(expr: str) -> str:
    return f"CAST(round(coalesce(sum(CAST({expr} AS DECIMAL(32,6))), 0), 2) AS DOUBLE)"


def _pct(part: str, whole: str) -> str:
    return f"CAST((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * {whole}) AS DOUBLE) / 100.0"


_FLAGGED_AMOUNT = "CASE WHEN is_flagged_fraud THEN amount ELSE 0 END"

# Cleaning stage.
COERCED_TRANSACTIONS_SQL = _with(_COERCED) + "SELECT * FROM coerced"
DATED_COERCED_SQL = _with(_COERCED) + 'SELECT *, CAST("timestamp" AS DATE) AS date_partition FROM coerced'
HOURED_COERCED_SQL = _with(_COERCED) + 'SELECT *, CAST(hour("timestamp") AS INTEGER) AS hour_partition FROM coerced'
COMPLETE_TRANSACTIONS_SQL = _with(_COERCED, _COMPLETE) + "SELECT * FROM complete"
DEDUPED_TRANSACTIONS_SQL = _with(_COERCED, _COMPLETE, _DEDUPED) + "SELECT * FROM deduped"
CLEANED_TRANSACTIONS_SQL = _CLEAN_CHAIN + "SELECT * FROM cleaned"

CLEANING_REJECTS_SQL = _with(_COERCED) + f"""
SELECT file_path, reason, count(*) AS rejected_rows FROM (
  SELECT file_path,
         CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
              WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount'
              WHEN row_number() OVER (PARTITION BY transaction_id, (user_id IS NULL OR amount IS NULL OR isnan(amount))
                                      {_SURVIVOR_ORDER}, file_path ASC NULLS LAST, upload_ts ASC NULLS LAST) > 1
              THEN 'duplicate' END AS reason
  FROM coerced) r
WHERE reason IS NOT NULL
GROUP BY file_path, reason"""

DUPLICATE_KEYS_SQL = _with(_COERCED, _COMPLETE) + f"""
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT row(transaction_id, user_id, "timestamp", amount, currency, merchant, merchant_category,
                          transaction_country, user_home_country, card_last4, ip_address, device_id, is_fraud_label)) AS versions,
       count(DISTINCT file_path) AS files
FROM complete GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = _with(_COERCED, _COMPLETE) + """
SELECT file_path, min(CAST(upload_ts AS DATE)) AS upload_date, count(*) AS dated_rows,
       count(*) FILTER (WHERE CAST("timestamp" AS DATE) < CAST(upload_ts AS DATE)) AS late_rows,
       count(*) FILTER (WHERE "timestamp" > upload_ts) AS ahead_rows,
       min(CAST("timestamp" AS DATE)) AS oldest_event_date
FROM complete WHERE "timestamp" IS NOT NULL GROUP BY file_path"""

BATCH_TOUCHED_DAYS_SQL = _with(_COERCED, _COMPLETE) + """
SELECT file_path, CAST("timestamp" AS DATE) AS date_partition, count(*) AS "rows",
       count(DISTINCT transaction_id) AS distinct_ids
FROM complete GROUP BY file_path, CAST("timestamp" AS DATE)"""

USER_HOME_CONFLICTS_SQL = _CLEAN_CHAIN + """
, per_home AS (SELECT user_id, user_home_country, count(*) AS n FROM cleaned GROUP BY ALL)
SELECT user_id, count(user_home_country) AS home_values, CAST(sum(n) AS BIGINT) AS "rows",
       arg_min(user_home_country, (-n, user_home_country)) FILTER (WHERE user_home_country IS NOT NULL) AS top_home
FROM per_home GROUP BY user_id HAVING count(user_home_country) >= 2"""

UNDATED_ROWS_SQL = _CLEAN_CHAIN + """
SELECT transaction_id, user_id, amount, merchant FROM cleaned WHERE "timestamp" IS NULL"""

# Scoring stage.
SCORED_TRANSACTIONS_SQL = _SCORE_CHAIN + "SELECT * FROM scored"
TRAILING_TIME_COUNT_SQL = _SCORE_CHAIN + "SELECT transaction_id, user_id, date_partition, txn_count_10min FROM scored"
TRAILING_ROW_COUNT_SQL = _SCORE_CHAIN + (
    "SELECT transaction_id, user_id, merchant, date_partition, merchant_repeat_count FROM scored"
)
FLAG_GEO_ANOMALY_SQL = _SCORE_CHAIN + (
    "SELECT transaction_id, transaction_country, user_home_country, flag_geo_anomaly FROM scored"
)
FLAG_HIGH_AMOUNT_SQL = _SCORE_CHAIN + "SELECT transaction_id, amount, flag_high_amount FROM scored"
FLAG_VELOCITY_SQL = _SCORE_CHAIN + "SELECT transaction_id, txn_count_10min, flag_velocity FROM scored"
FLAG_MERCHANT_ABUSE_SQL = _SCORE_CHAIN + (
    "SELECT transaction_id, merchant_repeat_count, amount, flag_merchant_abuse FROM scored"
)
WEIGHTED_SCORE_SQL = _SCORE_CHAIN + "SELECT transaction_id, fraud_score FROM scored"
FLAG_BY_SCORE_SQL = _SCORE_CHAIN + "SELECT transaction_id, fraud_score, is_flagged_fraud FROM scored"

# Reports over the scored rows.
DAILY_SUMMARY_SQL = _SCORE_CHAIN + f"""
SELECT date_partition, count(*) AS total_txns, count(*) FILTER (WHERE is_flagged_fraud) AS fraud_count,
       {_pct("count(*) FILTER (WHERE is_flagged_fraud)", "count(*)")} AS fraud_rate_pct,
       {_money("amount")} AS total_amount, {_money(_FLAGGED_AMOUNT)} AS fraud_amount
FROM scored GROUP BY date_partition ORDER BY date_partition DESC"""

HIGH_VALUE_FLAGGED_SQL = _SCORE_CHAIN + """
SELECT transaction_id, user_id, "timestamp", amount, merchant, transaction_country, user_home_country,
       fraud_score, flag_geo_anomaly, flag_high_amount, flag_velocity, flag_merchant_abuse
FROM scored WHERE is_flagged_fraud AND amount > 5000 ORDER BY amount DESC, transaction_id ASC"""

_USER_TOTALS = f"""
SELECT user_id, count(*) AS total_txns, count(*) FILTER (WHERE is_flagged_fraud) AS fraud_count,
       {_money("amount")} AS total_spent, {_money(_FLAGGED_AMOUNT)} AS fraud_amount,
       max(fraud_score) AS max_fraud_score
FROM scored GROUP BY user_id"""

USER_SUMMARY_SQL = _SCORE_CHAIN + _USER_TOTALS
TOP_FLAGGED_USERS_SQL = _SCORE_CHAIN + f"""
SELECT * FROM ({_USER_TOTALS}) u WHERE fraud_count >= 1 ORDER BY fraud_count DESC, user_id ASC LIMIT 10"""

MERCHANT_SUMMARY_SQL = _SCORE_CHAIN + f"""
, per_merchant AS (
  SELECT merchant, count(*) AS n, count(*) FILTER (WHERE is_flagged_fraud) AS f,
         CAST(sum(CAST(amount AS DECIMAL(32,6))) * 1000000 AS HUGEINT) AS units
  FROM scored GROUP BY merchant)
SELECT merchant, n AS total_txns, f AS fraud_count, {_pct("f", "n")} AS fraud_rate_pct,
       CAST(sign(units) * ((2 * abs(units) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100.0 AS avg_txn_amount
FROM per_merchant ORDER BY fraud_count DESC, merchant ASC NULLS FIRST"""

COUNTRY_SUMMARY_SQL = _SCORE_CHAIN + f"""
SELECT transaction_country, count(*) AS total_txns, count(*) FILTER (WHERE is_flagged_fraud) AS flagged_count,
       {_pct("count(*) FILTER (WHERE is_flagged_fraud)", "count(*)")} AS fraud_rate_pct,
       {_money(_FLAGGED_AMOUNT)} AS at_risk_amount
FROM scored GROUP BY transaction_country ORDER BY fraud_rate_pct DESC, transaction_country ASC NULLS FIRST"""

HOURLY_SUMMARY_SQL = _SCORE_CHAIN + f"""
SELECT date_partition, hour_partition, count(*) AS total_txns,
       count(*) FILTER (WHERE is_flagged_fraud) AS fraud_count, {_money("amount")} AS total_amount
FROM scored GROUP BY date_partition, hour_partition ORDER BY date_partition, hour_partition"""

SCORE_DISTRIBUTION_SQL = _SCORE_CHAIN + """
SELECT fraud_score, count(*) AS "rows", count(*) FILTER (WHERE is_fraud_label) AS labelled_fraud
FROM scored GROUP BY fraud_score ORDER BY fraud_score NULLS FIRST"""

RULE_COVERAGE_SQL = _SCORE_CHAIN + """
SELECT date_partition, count(*) AS "rows",
       count(*) FILTER (WHERE flag_geo_anomaly) AS geo, count(*) FILTER (WHERE flag_high_amount) AS high_amount,
       count(*) FILTER (WHERE flag_velocity) AS velocity, count(*) FILTER (WHERE flag_merchant_abuse) AS merchant_abuse,
       count(*) FILTER (WHERE is_flagged_fraud) AS flagged, count(*) FILTER (WHERE flag_geo_anomaly IS NULL) AS geo_unknown
FROM scored GROUP BY date_partition ORDER BY date_partition"""

USER_DAY_ACTIVITY_SQL = _SCORE_CHAIN + f"""
SELECT user_id, date_partition, count(*) AS txns, max(txn_count_10min) AS peak_10min,
       max(merchant_repeat_count) AS peak_merchant_repeat, count(*) FILTER (WHERE is_flagged_fraud) AS flagged,
       {_money("amount")} AS amount_total
FROM scored GROUP BY user_id, date_partition"""

VERDICT_VS_LABEL_SQL = _SCORE_CHAIN + """
SELECT is_fraud_label, is_flagged_fraud, count(*) AS "rows" FROM scored GROUP BY ALL"""

RULE_PRECISION_SQL = _SCORE_CHAIN + """
, labelled AS (SELECT * FROM scored WHERE is_fraud_label IS NOT NULL),
rules AS (
  SELECT 'geo' AS rule, flag_geo_anomaly AS hit, is_fraud_label AS truth FROM labelled
  UNION ALL SELECT 'high_amount', flag_high_amount, is_fraud_label FROM labelled
  UNION ALL SELECT 'velocity', flag_velocity, is_fraud_label FROM labelled
  UNION ALL SELECT 'merchant_abuse', flag_merchant_abuse, is_fraud_label FROM labelled
  UNION ALL SELECT 'flagged', is_flagged_fraud, is_fraud_label FROM labelled)
SELECT rule, count(*) FILTER (WHERE hit) AS fired, count(*) FILTER (WHERE hit AND truth) AS true_hits,
       count(*) FILTER (WHERE truth) AS labelled,
       CASE WHEN count(*) FILTER (WHERE hit) > 0
            THEN (count(*) FILTER (WHERE hit AND truth)) / (count(*) FILTER (WHERE hit)) END AS "precision",
       CASE WHEN count(*) FILTER (WHERE truth) > 0
            THEN (count(*) FILTER (WHERE hit AND truth)) / (count(*) FILTER (WHERE truth)) END AS recall
FROM rules GROUP BY rule"""

THRESHOLD_SWEEP_SQL = _SCORE_CHAIN + """
, known AS (SELECT fraud_score, is_fraud_label FROM scored WHERE fraud_score IS NOT NULL AND is_fraud_label IS NOT NULL),
thresholds AS (SELECT CAST(t AS INTEGER) AS threshold FROM range(0, 101, 10) r(t))
SELECT threshold,
       (SELECT count(*) FROM known WHERE fraud_score >= threshold) AS flagged,
       (SELECT count(*) FROM known WHERE fraud_score >= threshold AND is_fraud_label) AS true_hits,
       CASE WHEN (SELECT count(*) FROM known WHERE fraud_score >= threshold) > 0
            THEN (SELECT count(*) FROM known WHERE fraud_score >= threshold AND is_fraud_label)
                 / (SELECT count(*) FROM known WHERE fraud_score >= threshold) END AS "precision",
       CASE WHEN (SELECT count(*) FROM known WHERE is_fraud_label) > 0
            THEN (SELECT count(*) FROM known WHERE fraud_score >= threshold AND is_fraud_label)
                 / (SELECT count(*) FROM known WHERE is_fraud_label) END AS recall
FROM thresholds ORDER BY threshold"""

VELOCITY_BURSTS_SQL = _CLEAN_CHAIN + """
, d AS (SELECT *, epoch_us("timestamp") // 1000000 AS sec FROM cleaned WHERE date_partition IS NOT NULL),
g AS (SELECT *, CASE WHEN sec - lag(sec) OVER w > 600 OR lag(sec) OVER w IS NULL THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_id, date_partition ORDER BY "timestamp", transaction_id)),
r AS (SELECT *, sum(s) OVER (PARTITION BY user_id, date_partition ORDER BY "timestamp", transaction_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT user_id, date_partition, min("timestamp") AS burst_start, max("timestamp") AS burst_end,
       count(*) AS txns, CAST(round(sum(CAST(amount AS DECIMAL(32,6))), 2) AS DOUBLE) AS total_amount
FROM r GROUP BY user_id, date_partition, run HAVING count(*) >= 6"""

# Stored tables.
MERGED_CLEANED_SQL = _CLEAN_CHAIN + f"""
, stored AS (
  SELECT {_RECORD}, date_partition, hour_partition FROM cleaned_store s
  WHERE EXISTS (SELECT 1 FROM cleaned c WHERE c.date_partition IS NOT DISTINCT FROM s.date_partition)),
both_sides AS (SELECT * FROM stored UNION ALL SELECT * FROM cleaned)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id {_SURVIVOR_ORDER},
                               date_partition ASC NULLS LAST, hour_partition ASC NULLS LAST) AS rn
  FROM both_sides) WHERE rn = 1"""

_STORE_CLEANED = f"""
store_cleaned AS (SELECT {_RECORD}, date_partition, hour_partition FROM cleaned_store)"""
RESCORED_STORE_SQL = _with(_STORE_CLEANED, _scored_from("store_cleaned")) + "SELECT * FROM scored"

COMPACT_DAYS_SQL = _CLEAN_CHAIN + """
SELECT date_partition, count(*) AS "rows", CAST(1 AS BIGINT) AS files FROM cleaned GROUP BY date_partition"""

ROUTE_ARRIVALS_SQL = """
SELECT notice_id, arg_min(object.key, (received_at, event_time)) AS object_key,
       arg_min(bucket, (received_at, event_time)) AS bucket, min(received_at) AS first_received_at,
       count(*) AS deliveries,
       CASE WHEN arg_min(detail_type, (received_at, event_time)) = 'Object Created'
             AND arg_min(bucket, (received_at, event_time)) = 'txn-landing-zone'
             AND arg_min(object.key, (received_at, event_time)) IS NOT NULL
             AND contains(arg_min(object.key, (received_at, event_time)), 'raw/transactions')
            THEN 'run' ELSE 'skip' END AS action
FROM file_events GROUP BY notice_id ORDER BY first_received_at, notice_id"""


# Accounts, currencies and rule changes.
LINKED_ACCOUNTS_SQL = "WITH RECURSIVE " + ",".join((_COERCED, _COMPLETE, _DEDUPED, _CLEANED)) + """
, uses AS (SELECT DISTINCT user_id, 'device' AS kind, device_id AS v FROM cleaned WHERE trim(device_id, ' ') <> ''
           UNION SELECT DISTINCT user_id, 'address', ip_address FROM cleaned WHERE trim(ip_address, ' ') <> ''),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM uses a JOIN uses b USING (kind, v)),
reach AS (SELECT a AS user_id, b AS other FROM links
          UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other),
grouped AS (SELECT user_id, min(other) AS group_id, count(*) AS group_users FROM reach GROUP BY user_id)
SELECT * FROM grouped WHERE group_users > 1"""

COUNTRY_HOPS_SQL = _CLEAN_CHAIN + """
, ordered AS (
  SELECT transaction_id, user_id, lag(transaction_id) OVER w AS previous_id,
         lag(transaction_country) OVER w AS from_country, transaction_country AS to_country,
         epoch_us("timestamp") // 1000000 - lag(epoch_us("timestamp") // 1000000) OVER w AS gap_seconds
  FROM cleaned WHERE date_partition IS NOT NULL AND transaction_country IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id))
SELECT * FROM ordered WHERE from_country <> to_country"""

USER_VELOCITY_PROFILE_SQL = _SCORE_CHAIN + """
, peaks AS (SELECT user_id, date_partition, max(txn_count_10min) AS peak FROM scored GROUP BY ALL)
SELECT user_id, txn_count_10min, count(*) AS txns,
       (SELECT count(*) FROM peaks p WHERE p.user_id = s.user_id AND p.peak = s.txn_count_10min) AS peak_days
FROM scored s GROUP BY user_id, txn_count_10min"""

HISTORY_FEATURES_SQL = _SCORE_CHAIN + """
, pairs AS (
  SELECT s.transaction_id, count(h.transaction_id) AS n,
         CAST(sum(CAST(h.amount AS DECIMAL(32,6))) * 1000000 AS HUGEINT) AS units,
         epoch_us(any_value(s."timestamp")) // 1000000 - epoch_us(max(h."timestamp")) // 1000000 AS idle_seconds,
         count(DISTINCT h.device_id) AS devices,
         count(*) FILTER (WHERE h.device_id = s.device_id) AS d,
         count(*) FILTER (WHERE h.transaction_country = s.transaction_country) AS c,
         count(*) FILTER (WHERE h.merchant = s.merchant) AS m
  FROM scored s LEFT JOIN scored h ON h.user_id = s.user_id AND h."timestamp" < s."timestamp" GROUP BY s.transaction_id),
addresses AS (
  SELECT s.transaction_id, count(DISTINCT h.user_id) AS users FROM scored s
  LEFT JOIN scored h ON h.ip_address = s.ip_address AND h."timestamp" < s."timestamp" AND h.user_id <> s.user_id GROUP BY ALL)
SELECT transaction_id, n AS prior_txns,
       CASE WHEN n > 0 THEN CAST(sign(units) * ((2 * abs(units) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100.0 END AS prior_mean,
       idle_seconds, devices AS prior_devices,
       CASE WHEN device_id IS NOT NULL THEN d = 0 END AS new_device,
       CASE WHEN transaction_country IS NOT NULL THEN c = 0 END AS new_country,
       CASE WHEN merchant IS NOT NULL THEN m = 0 END AS new_merchant,
       CASE WHEN ip_address IS NOT NULL THEN users END AS ip_users, is_fraud_label
FROM scored JOIN pairs USING (transaction_id) JOIN addresses USING (transaction_id)"""

SCORE_IN_DOLLARS_SQL = _SCORE_CHAIN + """
, coded AS (SELECT *, translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code FROM scored),
quotes AS (
  SELECT translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code, quote_id, quoted_at, usd_per_unit
  FROM fx_quotes WHERE usd_per_unit > 0 AND isfinite(usd_per_unit)),
priced AS (
  SELECT c.*, q.quote_id, CASE WHEN c.code = 'USD' THEN c.amount ELSE c.amount * q.usd_per_unit END AS amount_usd
  FROM coded c LEFT JOIN quotes q ON c.code <> 'USD' AND q.code = c.code AND q.quoted_at <= c."timestamp"
  QUALIFY row_number() OVER (PARTITION BY c.transaction_id ORDER BY q.quoted_at DESC NULLS LAST, q.quote_id DESC) = 1),
rescored AS (
  SELECT *, CAST(flag_geo_anomaly AS INTEGER) * 40 + CAST(amount_usd > 3000 AS INTEGER) * 30 + CAST(flag_velocity AS INTEGER) * 20
            + CAST(merchant_repeat_count > 3 AND amount_usd > 500 AS INTEGER) * 10 AS score
  FROM priced)
SELECT transaction_id, date_partition, amount_usd, quote_id, CAST(score AS INTEGER) AS fraud_score, score >= 40 AS is_flagged_fraud
FROM rescored"""

RULE_CHANGE_BACKTEST_SQL = _SCORE_CHAIN + """
, recounted AS (
  SELECT *, amount > 500 AND count(*) FILTER (WHERE amount > 500) OVER (
              PARTITION BY user_id, merchant, date_partition ORDER BY "timestamp", transaction_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 3 AS abuse
  FROM scored),
changed AS (
  SELECT *, fraud_score + 10 * (CAST(abuse AS INTEGER) - CAST(flag_merchant_abuse AS INTEGER)) AS new_score FROM recounted)
SELECT transaction_id, date_partition, fraud_score AS old_score, CAST(new_score AS INTEGER) AS new_score,
       is_flagged_fraud AS old_flagged, new_score >= 40 AS new_flagged, is_fraud_label
FROM changed WHERE fraud_score <> new_score"""

MERCHANT_CATEGORY_DRIFT_SQL = _CLEAN_CHAIN + """
, counts AS (
  SELECT merchant, date_partition AS day, merchant_category AS text, count(*) AS n FROM cleaned
  WHERE date_partition IS NOT NULL AND merchant_category IS NOT NULL GROUP BY ALL),
days AS (
  SELECT *, lag(day) OVER w AS day_before, lag(total) OVER w AS total_before
  FROM (SELECT merchant, day, sum(n) AS total, count(*) AS categories FROM counts GROUP BY ALL)
  WINDOW w AS (PARTITION BY merchant ORDER BY day)),
texts AS (
  SELECT d.merchant, d.day, c.text, c.n AS now, 0 AS before FROM days d JOIN counts c ON c.merchant IS NOT DISTINCT FROM d.merchant AND c.day = d.day
  UNION ALL
  SELECT d.merchant, d.day, c.text, 0, c.n FROM days d JOIN counts c ON c.merchant IS NOT DISTINCT FROM d.merchant AND c.day = d.day_before),
both_days AS (SELECT merchant, day, text, sum(now) AS now, sum(before) AS before FROM texts GROUP BY ALL)
SELECT d.merchant, d.day AS date_partition, any_value(d.categories) AS categories,
       CASE WHEN any_value(total_before) > 0 THEN count(*) FILTER (WHERE before = 0) END AS added,
       CASE WHEN any_value(total_before) > 0 THEN count(*) FILTER (WHERE now = 0) END AS gone,
       CAST((10000 * sum(abs(now * total_before - before * total)) + any_value(total * total_before))
            // (2 * any_value(total * total_before)) AS DOUBLE) / 100.0 AS shift_pct
FROM days d JOIN both_days b ON b.merchant IS NOT DISTINCT FROM d.merchant AND b.day = d.day GROUP BY d.merchant, d.day"""

AUDIT_LANDED_FILES_SQL = _with(_COERCED, _COMPLETE) + f"""
, records AS (SELECT DISTINCT file_path, {_RECORD} FROM complete),
equal AS (SELECT DISTINCT file_path, transaction_id FROM (
  SELECT r.file_path, {_RECORD} FROM records r INTERSECT SELECT f.file_path, {_RECORD} FROM cleaned_store, (SELECT DISTINCT file_path FROM txn_landed) f)),
ids AS (SELECT DISTINCT file_path, transaction_id FROM records)
SELECT f.file_path, count(i.transaction_id) AS ids,
       count(i.transaction_id) FILTER (WHERE i.transaction_id NOT IN (SELECT transaction_id FROM cleaned_store)) AS missing,
       count(i.transaction_id) FILTER (WHERE i.transaction_id IN (SELECT transaction_id FROM cleaned_store)
                                       AND (i.file_path, i.transaction_id) NOT IN (SELECT (file_path, transaction_id) FROM equal)) AS differing
FROM (SELECT DISTINCT file_path FROM txn_landed) f LEFT JOIN ids i USING (file_path) GROUP BY f.file_path"""

# Corrections of the stored tables.
REPAIRED_STORE_SQL = _with(_STORE_CLEANED, f"""
repaired AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id {_SURVIVOR_ORDER}) AS rn FROM store_cleaned) WHERE rn = 1)""",
    _scored_from("repaired")) + "SELECT * FROM scored"

WITHOUT_LARGEST_FILE_SQL = _with("""
largest AS (SELECT file_path FROM txn_landed GROUP BY file_path ORDER BY count(*) DESC, file_path LIMIT 1)""",
    _COERCED, _COMPLETE.replace("FROM coerced", "FROM (SELECT * FROM coerced WHERE file_path <> (SELECT file_path FROM largest))"),
    _DEDUPED, _CLEANED, _scored_from("cleaned")) + "SELECT * FROM scored"
