"""Change-capture jobs: filter, decode, quarantine, feed, replica and totals.

Each job reads the stored tables from a data folder and returns a DataFrame.
The SQL constants state the same results for DuckDB over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import schemas as S
from tidegate.functions import ratio as R
from tidegate.operators import ratio as ops
from tidegate.operators import history, replica
from tidegate.operators.scan import row_numbers
from tidegate.session import run_dir
from tidegate.sources import cdc
from tidegate.sources.tables import changes, slips


def cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows whose envelope comes from the captured table, repeats kept."""
    return cdc.filter_tables(changes(spark, data_dir), cdc.CAPTURED)


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed slip rows of the captured table, undecodable text kept aside."""
    return cdc.decode(changes(spark, data_dir))


def _captured_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.parse(changes(spark, data_dir)).where(cdc.is_captured())


def cdc_decode_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes of the captured table as all-null slip rows with seq and op."""
    parsed = _captured_parsed(spark, data_dir).where(F.col(f"{cdc.ENV}.after").isNull())
    image = dict(zip(S.SLIP_COLUMNS, cdc.typed_image(F.col(f"{cdc.ENV}.after"))))
    return parsed.select(
        "seq",
        F.col(f"{cdc.ENV}.op").alias("op"),
        image["id"],
        image["player_id"],
        image["game_code"],
        image["init_wager_amount"],
        image["return_amount"],
    ).dropDuplicates(["seq"])


def cdc_decode_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes wrapped with their schema, decoded from the payload."""
    parsed = _captured_parsed(spark, data_dir).where(F.col(cdc.WRAPPED))
    return (
        cdc.decoded(parsed)
        .select(
            "seq", "op", "id", "created_date", "game_code", "init_wager_amount",
            "return_amount", "player_id",
        )
        .dropDuplicates(["seq"])
    )


def cdc_decode_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five amounts read exactly from decimal text, other forms flagged."""
    parsed = _captured_parsed(spark, data_dir).where(F.col(f"{cdc.ENV}.after").isNotNull())
    image = dict(zip(S.SLIP_COLUMNS, cdc.typed_image(F.col(f"{cdc.ENV}.after"))))
    bad = F.col(cdc.BAD_AMOUNT)
    return parsed.select(
        "seq",
        *[F.when(~bad, image[c]).alias(c) for c in S.AMOUNT_COLUMNS],
        bad.alias("bad_amount"),
    ).dropDuplicates(["seq"])


def cdc_decode_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-microsecond dates of change images as exact UTC timestamps."""
    parsed = _captured_parsed(spark, data_dir).where(F.col(f"{cdc.ENV}.after").isNotNull())
    image = dict(zip(S.SLIP_COLUMNS, cdc.typed_image(F.col(f"{cdc.ENV}.after"))))
    return parsed.select(
        "seq", image["id"], image["created_date"], image["last_modified_date"]
    ).dropDuplicates(["seq"])


def cdc_corrupt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows that cannot be decoded, with the reason, written to their own
    table while the rest are decoded in the same pass."""
    path = f"{run_dir(spark, 'cdc_corrupt_quarantine')}/changes"
    _, quarantined = cdc.decode_split(changes(spark, data_dir), path)
    return quarantined


def cdc_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that change images carry beyond the slip's columns, or leave out."""
    return cdc.field_drift(changes(spark, data_dir))


def cdc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot followed by every decodable change, numbered in feed order."""
    return cdc.feed(slips(spark, data_dir), changes(spark, data_dir)).select(
        *cdc.FEED_COLUMNS
    )


def cdc_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row as a whole change envelope in JSON text."""
    return cdc.snapshot_envelopes(slips(spark, data_dir))


def slip_replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wager table with the change log applied as upserts and deletes,
    merged into a replica table that later runs continue from."""
    root = f"{run_dir(spark, 'slip_replica_merge')}/replica"
    current = replica.merge_into(spark, root, slips(spark, data_dir), changes(spark, data_dir))
    return current.select(*S.SLIP_COLUMNS)


def net_rtp_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio per key over the current table, each slip counted once."""
    current = replica.merge(slips(spark, data_dir), changes(spark, data_dir))
    return ops.key_totals(current, count_name="slips").select(
        "player_id", "game_code", "slips", "total_wager", "total_return", "rtp", "blocked"
    )


def rtp_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's per-key totals after the whole feed; updates count again."""
    rows = cdc.feed_rows(slips(spark, data_dir), changes(spark, data_dir))
    return ops.key_totals(rows, count_name="valid_rows").select(
        "player_id", "game_code", "valid_rows", "total_wager", "total_return", "rtp", "blocked"
    )


def slip_change_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag per decodable change of the captured table, one per seq: the
    envelope's commit time (``ts_ms``) minus the after-image's own change time
    (last modified, else created), in ms. Deletes have no after-image and no lag."""
    parsed = _captured_parsed(spark, data_dir).where(~F.col(cdc.BAD_AMOUNT))
    image = dict(zip(S.SLIP_COLUMNS, cdc.typed_image(F.col(f"{cdc.ENV}.after"))))
    changed = F.coalesce(image["last_modified_date"], image["created_date"])
    return parsed.select(
        "seq",
        F.col(f"{cdc.ENV}.op").alias("op"),
        image["id"],
        F.col(f"{cdc.ENV}.ts_ms").alias("ts_ms"),
        changed.alias("changed_at"),
        (F.col(f"{cdc.ENV}.ts_ms") - F.unix_millis(changed)).alias("lag_ms"),
    ).dropDuplicates(["seq"])


def slip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each slip has had, stored as a table that later runs extend."""
    root = f"{run_dir(spark, 'slip_history')}/history"
    return history.extend_history(spark, root, slips(spark, data_dir), changes(spark, data_dir))


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that do not fit the slip they change, a sign of lost or incomplete ones."""
    return history.audit_changes(slips(spark, data_dir), changes(spark, data_dir))


def _written_log(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The decoded log, stored once for jobs that read it several times."""
    path = f"{run_dir(spark, job)}/log"
    cdc.log_rows(changes(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def block_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the monitor blocks but the table as it stands does not, or the other way round.

    The monitor counts corrected slips again and keeps deleted ones."""
    table, log = slips(spark, data_dir), _written_log(spark, data_dir, "block_review")
    columns = [*ops.KEYS, "init_wager_amount", "return_amount"]
    monitor = ops.key_totals(table.select(columns).unionAll(log.select(columns)))
    net = ops.key_totals(replica.apply_changes(table, log))
    none = F.lit(None).cast(S.RATIO)
    both = monitor.select(*ops.KEYS, F.col("rtp").alias("monitor_rtp"), none.alias("net_rtp")).unionAll(
        net.select(*ops.KEYS, none, "rtp")
    ).groupBy(*ops.KEYS).agg(F.max("monitor_rtp").alias("monitor_rtp"), F.max("net_rtp").alias("net_rtp"))
    blocks, should = (F.coalesce(R.blocked(F.col(c)), F.lit(False)) for c in ("monitor_rtp", "net_rtp"))
    return both.where(blocks != should).withColumn("wrongly_blocked", blocks)


def wins_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net win per key over the current table, against what chance allows at the odds taken."""
    return ops.beyond_chance(replica.merge(slips(spark, data_dir), changes(spark, data_dir)))


def exposure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, the most the house stood to pay on open slips at any moment, and when."""
    path = f"{run_dir(spark, 'exposure_peaks')}/versions"
    log = cdc.log_rows(changes(spark, data_dir))
    events = history.first_events(slips(spark, data_dir)).unionByName(history.change_events(log))
    history.versions(events, history.seq_bucket(changes(spark, data_dir))).write.parquet(path)
    return history.exposure_peaks(spark.read.parquet(path))


MONITOR_COLUMNS = [
    "feed_order", "seq", "op", "id", "player_id", "game_code",
    "total_wager", "total_return", "rtp", "blocked", "message",
]


def monitor_batch(slips_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Per feed row: running totals, ratio and message in feed order (batch form).

    Totals run over (key, feed bucket) partitions and numbering over feed
    buckets, so neither a hot key nor the global order lands in one task.
    """
    rows = cdc.feed_rows(slips_df, changes_df)
    bucket = cdc.feed_bucket(slips_df, changes_df)
    totals = ops.running_totals(rows, order=[cdc.PHASE, cdc.POSITION], bucket=bucket)
    numbered = row_numbers(totals, [cdc.PHASE, cdc.POSITION], bucket, "feed_order")
    return ops.with_alerts(numbered).select(*MONITOR_COLUMNS)


# --- Result SQL (DuckDB) -------------------------------------------------

# Parsed change rows: readable (a JSON object), wrapped, the envelope, and
# whether an after-image amount is present but not decimal text.
_AMOUNT_BAD = (
    "(json_extract_string(env, '$.after.{c}') IS NOT NULL AND NOT ("
    "regexp_full_match(json_extract_string(env, '$.after.{c}'), '[0-9]+(\\.[0-9]{{0,2}})?') "
    "AND TRY_CAST(json_extract_string(env, '$.after.{c}') AS DECIMAL(19,2)) IS NOT NULL))"
)
_BAD = " OR ".join(_AMOUNT_BAD.format(c=c) for c in S.AMOUNT_COLUMNS)

PARSED_SQL = f"""
WITH p AS (
  SELECT seq, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' END,
                  false) AS readable
  FROM slip_changes),
j AS (SELECT seq, value, readable, CASE WHEN readable THEN value END AS text FROM p),
e AS (
  SELECT seq, value, readable,
         coalesce(json_type(text, '$.payload') = 'OBJECT', false) AS wrapped,
         CASE WHEN json_type(text, '$.payload') = 'OBJECT' THEN json_extract(text, '$.payload')
              ELSE TRY_CAST(text AS JSON) END AS env
  FROM j)
SELECT *,
       coalesce(json_extract_string(env, '$.source.db') || '.' ||
                json_extract_string(env, '$.source.table') = 'wager_core.bet_slip', false)
         AS captured,
       coalesce(json_type(env, '$.after') = 'OBJECT', false) AS has_after,
       coalesce(json_type(env, '$.after') = 'OBJECT' AND ({_BAD}), false) AS bad_amount
FROM e
"""


def _img(col: str, src: str = "after") -> str:
    path = f"'$.{src}.{col}'"
    if col in ("id", "player_id"):
        return f"CAST(json_extract(env, {path}) AS BIGINT)"
    if col in S.DATE_COLUMNS:
        return f"make_timestamp(CAST(json_extract(env, {path}) AS BIGINT))"
    if col in S.AMOUNT_COLUMNS:
        return f"TRY_CAST(json_extract_string(env, {path}) AS DECIMAL(19,2))"
    return f"json_extract_string(env, {path})"


def _slip_select(ok: str) -> str:
    return ", ".join(f"CASE WHEN {ok} THEN {_img(c)} END AS {c}" for c in S.SLIP_COLUMNS)


def _one_per_seq(body: str) -> str:
    return f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _rn FROM ({body})) WHERE _rn = 1"


CDC_TABLE_FILTER_SQL = f"SELECT seq, value FROM ({PARSED_SQL}) WHERE readable AND captured"

CDC_DECODE_SQL = _one_per_seq(
    f"""
SELECT seq,
       CASE WHEN readable AND NOT bad_amount THEN json_extract_string(env, '$.op') END AS op,
       {_slip_select('readable AND NOT bad_amount')},
       CASE WHEN NOT readable OR bad_amount THEN value END AS corrupt_record
FROM ({PARSED_SQL})
WHERE value IS NOT NULL AND (NOT readable OR captured)
"""
)

CDC_DECODE_DELETES_SQL = _one_per_seq(
    f"""
SELECT seq, json_extract_string(env, '$.op') AS op,
       CAST(NULL AS BIGINT) AS id, CAST(NULL AS BIGINT) AS player_id,
       CAST(NULL AS VARCHAR) AS game_code, CAST(NULL AS DECIMAL(19,2)) AS init_wager_amount,
       CAST(NULL AS DECIMAL(19,2)) AS return_amount
FROM ({PARSED_SQL})
WHERE readable AND captured AND NOT has_after
"""
)

CDC_DECODE_WRAPPED_SQL = _one_per_seq(
    f"""
SELECT seq,
       CASE WHEN NOT bad_amount THEN json_extract_string(env, '$.op') END AS op,
       CASE WHEN NOT bad_amount THEN {_img('id')} END AS id,
       CASE WHEN NOT bad_amount THEN {_img('created_date')} END AS created_date,
       CASE WHEN NOT bad_amount THEN {_img('game_code')} END AS game_code,
       CASE WHEN NOT bad_amount THEN {_img('init_wager_amount')} END AS init_wager_amount,
       CASE WHEN NOT bad_amount THEN {_img('return_amount')} END AS return_amount,
       CASE WHEN NOT bad_amount THEN {_img('player_id')} END AS player_id
FROM ({PARSED_SQL})
WHERE readable AND wrapped AND captured
"""
)

CDC_DECODE_DECIMALS_SQL = _one_per_seq(
    f"""
SELECT seq,
       {", ".join(f"CASE WHEN NOT bad_amount THEN {_img(c)} END AS {c}" for c in S.AMOUNT_COLUMNS)},
       bad_amount
FROM ({PARSED_SQL})
WHERE readable AND captured AND has_after
"""
)

CDC_DECODE_TIMESTAMPS_SQL = _one_per_seq(
    f"""
SELECT seq, {_img('id')} AS id, {_img('created_date')} AS created_date,
       {_img('last_modified_date')} AS last_modified_date
FROM ({PARSED_SQL})
WHERE readable AND captured AND has_after
"""
)

CDC_CORRUPT_QUARANTINE_SQL = _one_per_seq(
    f"""
SELECT seq, value,
       CASE WHEN NOT readable THEN 'unparseable' ELSE 'bad_amount' END AS reason
FROM ({PARSED_SQL})
WHERE value IS NOT NULL AND (NOT readable OR (captured AND bad_amount))
"""
)

CDC_FIELD_DRIFT_SQL = f"""
WITH a AS (
  SELECT seq, any_value(json_keys(env, '$.after')) AS sent FROM ({PARSED_SQL})
  WHERE readable AND captured AND has_after GROUP BY seq),
k AS (SELECT unnest({S.SLIP_COLUMNS}) AS field),
f AS (
  SELECT seq, field, 'unknown' AS problem FROM (SELECT seq, unnest(sent) AS field FROM a)
  WHERE field NOT IN (SELECT field FROM k)
  UNION ALL
  SELECT seq, field, 'missing' FROM a, k WHERE NOT list_contains(sent, field))
SELECT field, problem, COUNT(DISTINCT seq) AS changes, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM f GROUP BY field, problem
"""

# Decodable log rows of the captured table, one per seq.
LOG_SQL = _one_per_seq(
    f"""
SELECT seq, json_extract_string(env, '$.op') AS op, {_slip_select('true')},
       CAST(json_extract(env, '$.ts_ms') AS BIGINT) AS ts_ms, env,
       CAST(json_extract(env, '$.before.id') AS BIGINT) AS before_id
FROM ({PARSED_SQL})
WHERE readable AND captured AND NOT bad_amount
"""
)

FEED_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS seq, 'r' AS op, {", ".join(S.SLIP_COLUMNS)}, 0 AS phase, id AS pos
FROM bet_slip
UNION ALL
SELECT seq, op, {", ".join(S.SLIP_COLUMNS)}, 1 AS phase, seq AS pos FROM ({LOG_SQL})
"""

CDC_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY phase, pos) AS feed_order, seq, op,
       {", ".join(S.SLIP_COLUMNS)}
FROM ({FEED_SQL})
"""

_REPLICA_SQL = f"""
WITH ev AS (
  SELECT id, 0 AS phase, CAST(NULL AS BIGINT) AS seq, false AS gone, {", ".join(S.SLIP_COLUMNS[1:])}
  FROM bet_slip
  UNION ALL
  SELECT id, 1, seq, false, {", ".join(S.SLIP_COLUMNS[1:])} FROM ({LOG_SQL})
  WHERE op IN ('c', 'u') AND id IS NOT NULL
  UNION ALL
  SELECT before_id, 1, seq, true, {", ".join("NULL" for _ in S.SLIP_COLUMNS[1:])}
  FROM ({LOG_SQL}) WHERE op = 'd' AND before_id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY phase DESC, seq DESC) AS rn FROM ev)
SELECT {", ".join(S.SLIP_COLUMNS)} FROM l WHERE rn = 1 AND NOT gone
"""

SLIP_REPLICA_MERGE_SQL = _REPLICA_SQL

_IMAGE = ", ".join(S.SLIP_COLUMNS[1:])

# Each slip's snapshot row and changes; deletes have no image of their own.
_EVENTS_SQL = f"""
SELECT id, 'r' AS op, 0 AS phase, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS ts_ms,
       CAST(NULL AS JSON) AS env, {_IMAGE}
FROM bet_slip
UNION ALL
SELECT CASE WHEN op = 'd' THEN before_id ELSE id END, op, 1, seq, ts_ms, env, {_IMAGE}
FROM ({LOG_SQL})
WHERE op IN ('c', 'u', 'd') AND CASE WHEN op = 'd' THEN before_id ELSE id END IS NOT NULL
"""

SLIP_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, CAST(SUM(CASE WHEN op = 'd' THEN 0 ELSE 1 END) OVER w AS BIGINT) AS version,
         LEAD(seq) OVER w AS until_seq
  FROM ({_EVENTS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY phase, seq))
SELECT id, version, op, seq AS from_seq, until_seq, ts_ms, {_IMAGE} FROM v WHERE op <> 'd'
"""


def _told_apart(column: str) -> str:
    """Whether a before-image has another value for ``column`` than the row before (``was_``)."""
    told = _img(column, "before")
    bad = _AMOUNT_BAD.format(c=column).replace("$.after.", "$.before.") if column in S.AMOUNT_COLUMNS else "false"
    return f"CASE WHEN {told} IS DISTINCT FROM was_{column} OR {bad} THEN '{column}' END"


CHANGE_LOG_AUDIT_SQL = f"""
WITH w AS (
  SELECT *, coalesce(LAG(op) OVER w <> 'd', false) AS there,
         {", ".join(f"LAG({c}) OVER w AS was_{c}" for c in S.SLIP_COLUMNS)}
  FROM ({_EVENTS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY phase, seq)),
p AS (
  SELECT seq, op, id, there,
         CASE WHEN there AND op <> 'c'
              THEN concat_ws(',', {", ".join(_told_apart(c) for c in sorted(S.SLIP_COLUMNS))}) END AS differing
  FROM w WHERE phase = 1)
SELECT seq, op, id,
       CASE WHEN op = 'c' THEN 'exists' WHEN NOT there THEN 'missing' ELSE 'differs' END AS problem,
       nullif(differing, '') AS differing
FROM p
WHERE CASE WHEN op = 'c' THEN there ELSE NOT there OR differing <> '' END
"""


def _key_totals_sql(source: str, count_name: str) -> str:
    return f"""
WITH t AS (
  SELECT player_id, game_code, COUNT(*) AS {count_name},
         CAST(SUM(init_wager_amount) AS DECIMAL(38,2)) AS total_wager,
         CAST(SUM(return_amount) AS DECIMAL(38,2)) AS total_return
  FROM ({source})
  WHERE init_wager_amount IS NOT NULL AND return_amount IS NOT NULL
  GROUP BY player_id, game_code),
q AS (
  SELECT *, CASE WHEN CAST(total_wager * 100 AS HUGEINT) <> 0 THEN
      sign(CAST(total_return * 100 AS HUGEINT)) * sign(CAST(total_wager * 100 AS HUGEINT)) *
      ((2 * abs(CAST(total_return * 100 AS HUGEINT)) * 1000000
        + abs(CAST(total_wager * 100 AS HUGEINT)))
       // (2 * abs(CAST(total_wager * 100 AS HUGEINT)))) END AS micro
  FROM t)
SELECT player_id, game_code, {count_name}, total_wager, total_return,
       CAST((CASE WHEN micro < 0 THEN '-' ELSE '' END) || CAST(abs(micro) // 1000000 AS VARCHAR)
            || '.' || lpad(CAST(abs(micro) % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(38,6)) AS rtp,
       micro > 2000000 AS blocked
FROM q
"""


NET_RTP_BY_KEY_SQL = _key_totals_sql(_REPLICA_SQL, "slips")
RTP_FINAL_STATE_SQL = _key_totals_sql(FEED_SQL, "valid_rows")

SLIP_CHANGE_LATENCY_SQL = _one_per_seq(
    f"""
SELECT seq, json_extract_string(env, '$.op') AS op, {_img('id')} AS id,
       CAST(json_extract(env, '$.ts_ms') AS BIGINT) AS ts_ms,
       coalesce({_img('last_modified_date')}, {_img('created_date')}) AS changed_at,
       CAST(json_extract(env, '$.ts_ms') AS BIGINT)
         - CAST(floor(epoch_us(coalesce({_img('last_modified_date')}, {_img('created_date')})) / 1000) AS BIGINT)
         AS lag_ms
FROM ({PARSED_SQL})
WHERE readable AND captured AND NOT bad_amount
"""
)

BLOCK_REVIEW_SQL = f"""
WITH m AS ({RTP_FINAL_STATE_SQL}), n AS ({NET_RTP_BY_KEY_SQL})
SELECT coalesce(m.player_id, n.player_id) AS player_id, coalesce(m.game_code, n.game_code) AS game_code,
       m.rtp AS monitor_rtp, n.rtp AS net_rtp, coalesce(m.blocked, false) AS wrongly_blocked
FROM m FULL JOIN n ON m.player_id IS NOT DISTINCT FROM n.player_id AND m.game_code IS NOT DISTINCT FROM n.game_code
WHERE coalesce(m.blocked, false) <> coalesce(n.blocked, false)
"""

WINS_BEYOND_CHANCE_SQL = f"""
WITH t AS (
  SELECT player_id, game_code, COUNT(*) AS slips,
         CAST(SUM(return_amount - init_wager_amount) AS DECIMAL(38,2)) AS net_win,
         sqrt(SUM(CAST(init_wager_amount AS DOUBLE) * CAST(init_wager_amount AS DOUBLE) * CAST(odds - 1 AS DOUBLE))) AS deviation
  FROM ({_REPLICA_SQL})
  WHERE return_amount IS NOT NULL AND init_wager_amount > 0 AND odds > 1
  GROUP BY player_id, game_code)
SELECT *, CAST(net_win AS DOUBLE) / deviation AS score FROM t
"""

# Exposure after the start (-1) and after every change that touches the game.
EXPOSURE_PEAKS_SQL = f"""
WITH v AS ({SLIP_HISTORY_SQL}),
o AS (SELECT game_code, coalesce(from_seq, -1) AS since, until_seq, coalesce(payoff_amount, 0) AS amount
      FROM v WHERE return_amount IS NULL),
p AS (SELECT DISTINCT game_code, -1 AS pos FROM v UNION SELECT game_code, since FROM o
      UNION SELECT game_code, until_seq FROM o WHERE until_seq IS NOT NULL),
d AS (SELECT game_code, since AS pos, amount, 1 AS n FROM o
      UNION ALL SELECT game_code, until_seq, -amount, -1 FROM o WHERE until_seq IS NOT NULL),
s AS (SELECT p.game_code, p.pos, coalesce(SUM(amount), 0) AS amount, coalesce(SUM(n), 0) AS n
      FROM p LEFT JOIN d ON d.pos = p.pos AND d.game_code IS NOT DISTINCT FROM p.game_code GROUP BY ALL),
e AS (SELECT game_code, pos, SUM(amount) OVER w AS exposure, SUM(n) OVER w AS open_slips
      FROM s WINDOW w AS (PARTITION BY game_code ORDER BY pos)),
r AS (SELECT *, row_number() OVER (PARTITION BY game_code ORDER BY exposure DESC, pos) AS top,
             first_value(exposure) OVER (PARTITION BY game_code ORDER BY pos DESC) AS last_exposure FROM e)
SELECT game_code, CAST(exposure AS DECIMAL(38,2)) AS peak_exposure, nullif(pos, -1) AS peak_seq,
       (SELECT any_value(CAST(json_extract(env, '$.ts_ms') AS BIGINT)) FROM ({PARSED_SQL}) c WHERE c.seq = r.pos) AS peak_ts_ms,
       CAST(open_slips AS BIGINT) AS open_slips, CAST(last_exposure AS DECIMAL(38,2)) AS last_exposure
FROM r WHERE top = 1
"""
