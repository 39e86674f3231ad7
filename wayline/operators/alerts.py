"""Operators over captured traffic-alert feed lines.

A capture DataFrame has one row per line of a capture file, with at least the
columns ``file_name`` and ``line`` (and usually ``line_id`` and ``line_no``).
The operators filter raw text before any JSON is parsed, so the costly parse
runs only on the lines that can still qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.codes import alert_subtype_code, alert_type_code
from wayline.functions.text import group_matches, strip_ws
from wayline.functions.timefuncs import millis_to_utc, utc_day, utc_hour
from wayline.operators.common import bind, bind_json_object, json_number
from wayline.operators.storage import stored

# Pattern that selects alert lines: the line must end with 13 digits (the
# pubMillis value) and a closing brace.
DEFAULT_PATTERN = r"(.*)(?P<pubMillis>\d{13})}$"

# Default study window in epoch seconds, half-open: [first, last).
DEFAULT_FIRST_EPOCH = 1451606400
DEFAULT_LAST_EPOCH = 1483228799

# Raw substring that marks a traffic-jam object (tested case-sensitively).
JAM_MARKER = "jams"

# Columns of a coded study row, in output order.
STUDY_COLUMNS = [
    "uuid", "city", "report_rating", "confidence", "reliability", "alert_type",
    "alert_subtype", "road_type", "magvar", "street", "pub_millis",
    "report_time_utc", "latitude", "longitude",
]

# Alert keys read from a line.  The time and the position must be JSON numbers.
# Other values are read as text and cast later, so numeric text such as "7" is
# accepted and a bad value is reported instead of hiding the whole record.
ALERT_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "uuid", "city", "reportRating", "confidence", "reliability", "type",
        "subtype", "roadType", "magvar", "street",
    )]
    + [T.StructField("pubMillis", T.LongType()), T.StructField("location", T.StructType(
        [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))]
)

# Integer keys that must hold an integer (or integer text) when present.
_SMALLINT_KEYS = {
    "reportRating": "report_rating",
    "confidence": "confidence",
    "reliability": "reliability",
    "roadType": "road_type",
    "magvar": "magvar",
}


# ---------------------------------------------------------------- filters

def is_jam_line(line: Column) -> Column:
    """True when the raw line holds the substring 'jams' (case-sensitive)."""
    return line.contains(JAM_MARKER)


def drop_jam_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines that contain 'jams' anywhere in their raw text."""
    return lines.filter(~is_jam_line(F.col(line_col)))


def regex_line_filter(lines: DataFrame, pattern: str = DEFAULT_PATTERN,
                      line_col: str = "line", group: str = "pubMillis") -> DataFrame:
    """Keep lines whose stripped text matches ``pattern`` (search semantics).

    ``pattern`` uses Python syntax and must have a named group ``group``; its
    text in the first match becomes ``pub_millis`` (bigint).  Each line is
    searched once.
    """
    found = bind(lines, "_found", group_matches(strip_ws(F.col(line_col)), pattern, group))
    return (found.filter(F.size("_found") > 0)
            .withColumn("pub_millis", F.get("_found", F.lit(0)).try_cast("bigint")).drop("_found"))


def in_epoch_window(millis: Column, first_epoch: int, last_epoch: int) -> Column:
    """first_epoch <= floor(millis / 1000) < last_epoch, in integer arithmetic."""
    return (millis >= F.lit(first_epoch * 1000)) & (millis < F.lit(last_epoch * 1000))


def epoch_window_filter(df: DataFrame, first_epoch: int = DEFAULT_FIRST_EPOCH,
                        last_epoch: int = DEFAULT_LAST_EPOCH,
                        millis_col: str = "pub_millis") -> DataFrame:
    """Keep rows whose publication second lies in [first_epoch, last_epoch)."""
    return df.filter(in_epoch_window(F.col(millis_col), first_epoch, last_epoch))


def qualifying_lines(lines: DataFrame, pattern: str = DEFAULT_PATTERN,
                     first_epoch: int = DEFAULT_FIRST_EPOCH,
                     last_epoch: int = DEFAULT_LAST_EPOCH) -> DataFrame:
    """Non-jam lines matching ``pattern`` whose pubMillis lies in the window."""
    return epoch_window_filter(
        regex_line_filter(drop_jam_lines(lines), pattern), first_epoch, last_epoch
    )


def matching_files(lines: DataFrame, file_regex: str = DEFAULT_PATTERN,
                   first_epoch: int = DEFAULT_FIRST_EPOCH,
                   last_epoch: int = DEFAULT_LAST_EPOCH) -> DataFrame:
    """Distinct ``file_name`` of files with at least one qualifying line.

    The distinct is aggregated partially on each partition before the shuffle,
    so the exchange carries at most one row per file and partition.
    """
    if file_regex is None:
        return parsed_window_lines(lines, first_epoch, last_epoch).select("file_name").distinct()
    return (qualifying_lines(lines, file_regex, first_epoch, last_epoch)
            .select("file_name").distinct())


def files_examined(lines: DataFrame) -> DataFrame:
    """One row ``files``: the number of distinct file names in the input."""
    return lines.agg(F.count_distinct("file_name").alias("files"))


def lines_of_matching_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line (jam, broken and repeated lines included) of the given files.

    A left semi join keeps each line once however many of its file's lines
    qualified.  Adaptive execution broadcasts ``files`` when its measured size
    is small and uses a shuffle join otherwise.
    """
    return lines.join(files.select("file_name"), "file_name", "left_semi")


# ---------------------------------------------------------------- decoding

def decode_alerts(lines: DataFrame, line_col: str = "line",
                  keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
                  raw_fields: tuple[str, ...] = ()) -> DataFrame:
    """Decode each line into the 14 study columns plus ``reject_reason``.

    ``reject_reason`` is NULL for a decoded line, else the first that applies
    of 'bad_json', 'no_pub_millis', 'no_location' and 'bad_number'.  Absent
    confidence and reliability become 0; other absent keys are NULL.
    ``raw_fields`` adds raw JSON values, such as 'type', as ``raw_<key>``.
    """
    keep = tuple(c for c in keep if c in lines.columns)
    staged = bind_json_object(lines, "_alert", F.col(line_col), ALERT_JSON_SCHEMA, list(keep))
    alert = F.col("_alert")
    cols = _decode_from_struct(alert)
    extra = [alert[k].alias(f"raw_{k}") for k in raw_fields]
    return staged.select(
        *keep, *[cols[c].alias(c) for c in STUDY_COLUMNS], *extra,
        cols["reject_reason"].alias("reject_reason"),
    )


def _decode_from_struct(parsed: Column) -> dict[str, Column]:
    bad_json = parsed.isNull()
    millis = parsed["pubMillis"]
    lon = parsed["location"]["x"]
    lat = parsed["location"]["y"]
    numbers = {out: parsed[key].try_cast("smallint") for key, out in _SMALLINT_KEYS.items()}
    bad_number = F.lit(False)
    for key, out in _SMALLINT_KEYS.items():
        bad_number = bad_number | (parsed[key].isNotNull() & numbers[out].isNull())
    reason = (
        F.when(bad_json, F.lit("bad_json"))
        .when(millis.isNull(), F.lit("no_pub_millis"))
        .when(lon.isNull() | lat.isNull(), F.lit("no_location"))
        .when(bad_number, F.lit("bad_number"))
    )
    return {
        "uuid": parsed["uuid"],
        "city": parsed["city"],
        "report_rating": numbers["report_rating"],
        "confidence": F.coalesce(numbers["confidence"], F.lit(0).cast("smallint")),
        "reliability": F.coalesce(numbers["reliability"], F.lit(0).cast("smallint")),
        "alert_type": alert_type_code(parsed["type"]),
        "alert_subtype": alert_subtype_code(parsed["subtype"]),
        "road_type": numbers["road_type"],
        "magvar": numbers["magvar"],
        "street": parsed["street"],
        "pub_millis": millis,
        "report_time_utc": millis_to_utc(millis),
        "latitude": lat,
        "longitude": lon,
        "reject_reason": reason,
    }


def decoded_alerts(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_alerts`` that decoded, without the reason column."""
    return decoded.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def alert_rejects(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_alerts`` that did not decode, with their reason."""
    keep = [c for c in ("line_id", "file_name", "line_no") if c in decoded.columns]
    return (decoded.filter(F.col("reject_reason").isNotNull())
            .select(*keep, F.col("reject_reason").alias("reason")))


# ---------------------------------------------------------------- study set

def alert_study(lines: DataFrame, first_epoch: int = DEFAULT_FIRST_EPOCH,
                last_epoch: int = DEFAULT_LAST_EPOCH,
                file_regex: str = DEFAULT_PATTERN,
                record_regex: str = DEFAULT_PATTERN) -> DataFrame:
    """Capture lines -> decoded study rows with ``reject_reason``.

    Files are selected by ``file_regex``; the lines of selected files that
    qualify under ``record_regex`` are decoded.  A pattern of None selects by
    the parsed pubMillis instead of the raw text.  With equal patterns every
    qualifying line lies in a selected file, so the semi join is skipped.
    Duplicated lines give duplicated rows.
    """
    source = lines
    if file_regex != record_regex:
        files = matching_files(lines, file_regex, first_epoch, last_epoch)
        source = lines_of_matching_files(lines, files)
    if record_regex is None:
        return parsed_window_lines(source, first_epoch, last_epoch)
    return decode_alerts(qualifying_lines(source, record_regex, first_epoch, last_epoch))


def parsed_window_lines(lines: DataFrame, first_epoch: int, last_epoch: int) -> DataFrame:
    """Decoded non-jam lines whose parsed pubMillis lies in the window (no
    pattern is used); lines that carry such a pubMillis but fail another
    check keep their ``reject_reason``."""
    decoded = decode_alerts(drop_jam_lines(lines))
    return decoded.filter(in_epoch_window(F.col("pub_millis"), first_epoch, last_epoch))


def ingest_stats(lines: DataFrame, first_epoch: int = DEFAULT_FIRST_EPOCH,
                 last_epoch: int = DEFAULT_LAST_EPOCH,
                 file_regex: str = DEFAULT_PATTERN,
                 record_regex: str = DEFAULT_PATTERN) -> DataFrame:
    """Counters of a study run in one row.

    files, lines, jam_lines, kept_lines: the selected files and their lines;
    study_rows, study_uuids: decoded study rows and their distinct uuids.
    Lines are counted per file, and files without a qualifying line are left
    out of the sums, so that no line is joined with its file's verdict.
    """
    source = lines
    if file_regex != record_regex:
        source = lines_of_matching_files(lines, matching_files(lines, file_regex, first_epoch, last_epoch))
    staged = source.select("file_name", "line", is_jam_line(F.col("line")).alias("jam"))
    staged = bind(staged, "_found", F.when(~F.col("jam"), group_matches(strip_ws(F.col("line")), record_regex, "pubMillis")))
    millis = F.get("_found", F.lit(0)).try_cast("bigint")
    staged = staged.withColumn("hit", F.coalesce(in_epoch_window(millis, first_epoch, last_epoch), F.lit(False)))
    staged = bind_json_object(staged, "_alert", F.when(F.col("hit"), strip_ws(F.col("line"))),
                              ALERT_JSON_SCHEMA, ["file_name", "jam", "hit"])
    cols = _decode_from_struct(F.col("_alert"))
    rows = staged.select("file_name", "jam", "hit", cols["uuid"].alias("uuid"),
                         (F.col("_alert").isNotNull() & cols["reject_reason"].isNull()).alias("study"))
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("jam").alias("jam_lines"),
        F.count_if("study").alias("study_rows"), F.bool_or("hit").alias("hit"))
    if file_regex == record_regex:
        per_file = per_file.filter("hit")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return per_file.agg(
        F.count(F.lit(1)).alias("files"), total("lines").alias("lines"), total("jam_lines").alias("jam_lines"),
        (total("lines") - total("jam_lines")).alias("kept_lines"), total("study_rows").alias("study_rows"),
    ).withColumn("study_uuids", rows.filter("study").agg(F.count_distinct("uuid")).scalar())


def corpus_counts(lines: DataFrame) -> DataFrame:
    """True file and line counts of a whole capture corpus, in one row."""
    return lines.agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


# Alert table spec checks: uuid shape and text lengths.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
TEXT_LIMITS = {"city": 64, "street": 128}


def check_study_rows(study: DataFrame) -> DataFrame:
    """Enforce the alert table spec on study rows.

    uuid present and 8-4-4-4-12 hexadecimal; city and street within their
    lengths; codes, pubMillis, time and position present; latitude and
    longitude fit decimal(9,6) after rounding half up to six places (they
    become decimal columns).  ``reasons`` lists the failed checks.
    """
    lat = F.col("latitude").try_cast("decimal(9,6)")
    lon = F.col("longitude").try_cast("decimal(9,6)")
    checks = [
        F.when(F.col("uuid").isNull(), F.lit("uuid:missing"))
        .when(~F.col("uuid").rlike(UUID_PATTERN), F.lit("uuid:format")),
        *[F.when(F.length(c) > n, F.lit(f"{c}:length")) for c, n in TEXT_LIMITS.items()],
        *[F.when(F.col(c).isNull(), F.lit(f"{c}:missing"))
          for c in ("alert_type", "alert_subtype", "pub_millis", "report_time_utc")],
        F.when(lat.isNull(), F.lit("latitude:range")),
        F.when(lon.isNull(), F.lit("longitude:range")),
    ]
    return study.withColumns({
        "latitude": lat, "longitude": lon,
        "reasons": F.array_compact(F.array(*checks)),
    })


# ---------------------------------------------------------------- duplicates

def in_file_duplicates(lines: DataFrame) -> DataFrame:
    """Non-jam lines repeated inside one file: (file_name, line, repeats).

    Lines compare as exact text.  ``repeats`` is occurrences - 1.  The count
    is combined on each partition before the shuffle.
    """
    return (drop_jam_lines(lines).groupBy("file_name", "line")
            .agg((F.count(F.lit(1)) - 1).alias("repeats"))
            .filter(F.col("repeats") > 0))


def duplicates_report(duplicates: DataFrame) -> DataFrame:
    """One row per repeated line text: the list of its files, each file once
    per repeat, in ascending file order."""
    per_file = F.struct(F.col("file_name").alias("file"),
                        F.array_repeat("file_name", F.col("repeats").cast("int")).alias("copies"))
    return (duplicates.groupBy("line")
            .agg(F.sort_array(F.collect_list(per_file)).alias("_files"))
            .select("line", F.flatten(F.transform("_files", lambda s: s["copies"])).alias("file_names")))


# ---------------------------------------------------------------- per alert

def collapse_alerts(decoded: DataFrame, last_report: bool = False) -> DataFrame:
    """One row per uuid: its latest captured state, report and file counts.

    Capture order is (file_name, line_no).  All aggregates are partial, so a
    uuid present in every file is combined on each partition first; the
    distinct file count is planned as a two-level aggregation keyed first by
    (uuid, file_name).  ``last_report`` adds the place of the latest report as
    a column of that name.
    """
    order = F.struct("file_name", "line_no")
    state = F.struct("pub_millis", "alert_type", "alert_subtype", "confidence",
                     "reliability", "latitude", "longitude", "street",
                     *([order.alias("last_report")] if last_report else []))
    return (decoded.filter(F.col("uuid").isNotNull())
            .groupBy("uuid")
            .agg(
                F.count(F.lit(1)).alias("reports"),
                F.count_distinct("file_name").alias("files"),
                F.min("file_name").alias("first_file"),
                F.max("file_name").alias("last_file"),
                F.max_by(state, order).alias("_last"),
            )
            .select("uuid", "reports", "files", "first_file", "last_file", "_last.*"))


def alert_history(decoded: DataFrame) -> DataFrame:
    """One row per uuid and version of its reported state, in capture order.

    A version is a run of reports that agree in every decoded column (NULL
    equals NULL); a state that returns after a change is a new version.
    Reports are cut into ranges of that order, so one busy alert is spread
    over many tasks.  Versions are counted within each range, and are final for
    alerts that lie in one.  For the others, what the ranges before add follows
    from their first and last states and their counts.
    """
    state = [c for c in STUDY_COLUMNS if c != "uuid"]
    order = ["file_name", "line_no", "line_id"]
    rows = decoded.filter(F.col("uuid").isNotNull()).select("uuid", *order, F.struct(*state).alias("state"))
    rows = rows.repartitionByRange("uuid", *order).withColumn("range", F.spark_partition_id())
    captured = Window.partitionBy("range", "uuid").orderBy(*order)
    until_now = captured.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only the first and the last report of each run are kept, so the rows need no second sort.
    ends = rows.withColumns({
        "no": F.row_number().over(captured), "opens": ~F.lag("state").over(captured).eqNullSafe(F.col("state")),
        "closes": ~F.lead("state").over(captured).eqNullSafe(F.col("state"))}).where("opens or closes")
    runs = stored(ends.select(
        "range", "uuid", "state", "opens", (F.sum(F.col("opens").cast("bigint")).over(until_now) - 1).alias("changes"),
        F.when(F.col("closes"), 1).otherwise(F.lead("no").over(captured) - F.col("no") + 1).cast("bigint").alias("reports"),
        F.col("file_name").alias("first_file"),
        F.when(F.col("closes"), F.col("file_name")).otherwise(F.lead("file_name").over(captured)).alias("last_file"),
    ).where("opens").drop("opens"))
    columns = ["uuid", "version", "reports", "first_file", "last_file", "state.*"]
    # At most one alert goes on from a range into the next, so this list is short.
    spread = stored(runs.groupBy("uuid").agg(F.min("range").alias("from"), F.max("range").alias("to")).where("from < to").select("uuid"))
    whole = runs.join(spread, "uuid", "left_anti").withColumn("version", F.col("changes") + 1).select(*columns)
    parts = runs.join(spread, "uuid", "left_semi")
    ranges = parts.groupBy("uuid", "range").agg(
        F.max("changes").alias("within"), F.min_by("state", "changes").alias("first"), F.max_by("state", "changes").alias("last"))
    in_turn = Window.partitionBy("uuid").orderBy("range")
    opens = (~F.lag("last").over(in_turn).eqNullSafe(F.col("first"))).cast("bigint")
    before = ranges.withColumn("opens", opens).select(
        "uuid", "range", (F.sum(F.col("opens") + F.col("within")).over(in_turn) - F.col("within")).alias("before"))
    joined = (parts.join(before, ["uuid", "range"])
              .groupBy("uuid", (F.col("before") + F.col("changes")).alias("version"), "state")
              .agg(F.sum("reports").alias("reports"), F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file")))
    return whole.unionByName(joined.select(*columns))


# ---------------------------------------------------------------- codes and counts

def type_code_counts(decoded: DataFrame) -> DataFrame:
    """Distinct raw type text -> code, with the number of decoded lines."""
    return (decoded.groupBy(F.col("raw_type").alias("type_text"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("type_text", alert_type_code(F.col("type_text")).alias("alert_type"), "lines"))


def subtype_code_counts(decoded: DataFrame) -> DataFrame:
    """Distinct raw subtype text -> code, with the number of decoded lines."""
    return (decoded.groupBy(F.col("raw_subtype").alias("subtype_text"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("subtype_text", alert_subtype_code(F.col("subtype_text")).alias("alert_subtype"),
                    "lines"))


# grouping_id over (hour, road_type, alert_type, alert_subtype) -> grouping name
_GROUPING_NAMES = {7: "hour", 11: "road_type", 14: "subtype", 13: "type", 12: "type_subtype"}


def alert_counts(study: DataFrame) -> DataFrame:
    """Study row counts by hour, road type, subtype, type and type+subtype.

    One grouping-sets aggregation scans the input once; ``grouping`` names
    the set, and a NULL road type is a group of its own.
    """
    staged = study.select(
        utc_hour(F.col("pub_millis")).alias("hour"), "road_type", "alert_type", "alert_subtype"
    )
    counted = staged.groupingSets(
        [["hour"], ["road_type"], ["alert_subtype"], ["alert_type"], ["alert_type", "alert_subtype"]],
        "hour", "road_type", "alert_type", "alert_subtype",
    ).agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("alerts"))
    names = F.create_map(*[x for k, v in _GROUPING_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return counted.select(
        F.element_at(names, F.col("_gid").cast("int")).alias("grouping"),
        F.col("hour").cast("int").alias("hour"), "road_type", "alert_type", "alert_subtype", "alerts",
    )


def distinct_alerts_by_day(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct uuids (HyperLogLog++) and exact lines."""
    return (decoded.filter(F.col("uuid").isNotNull())
            .groupBy(utc_day(F.col("pub_millis")).alias("day"))
            .agg(F.approx_count_distinct("uuid", rsd).alias("approx_uuids"),
                 F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- subtype file filters

# Subtypes used by the file-selection comparisons.
STUDY_SUBTYPES = ("ACCIDENT_MINOR", "ACCIDENT_MAJOR", "HAZARD_ON_SHOULDER_CAR_STOPPED")

# Default window for the comparisons: 8 June 2017 UTC, in epoch seconds.
SUBTYPE_FIRST_EPOCH = 1496880000
SUBTYPE_LAST_EPOCH = 1496966399

_SUBTYPE_JSON_SCHEMA = T.StructType([
    T.StructField("subtype", T.StringType()),
    T.StructField("pubMillis", T.StringType()),
])


def _bind_subtype_json(lines: DataFrame) -> DataFrame:
    return bind_json_object(lines, "_p", strip_ws(F.col("line")), _SUBTYPE_JSON_SCHEMA, ["file_name"])


def _parsed_in_window(first_epoch: int, last_epoch: int) -> Column:
    parsed = F.col("_p")
    ok = parsed.isNotNull()
    seconds = json_number(parsed["pubMillis"]) / 1000.0
    in_window = (seconds >= first_epoch) & (seconds < last_epoch)
    return ok & F.coalesce(in_window, F.lit(False))


def subtype_files_parsed(lines: DataFrame, subtypes=STUDY_SUBTYPES,
                         first_epoch: int = SUBTYPE_FIRST_EPOCH,
                         last_epoch: int = SUBTYPE_LAST_EPOCH) -> DataFrame:
    """Files with a non-jam line whose parsed subtype is listed, in the window."""
    staged = _bind_subtype_json(drop_jam_lines(lines))
    hit = _parsed_in_window(first_epoch, last_epoch) & F.col("_p")["subtype"].isin(list(subtypes))
    return staged.filter(F.coalesce(hit, F.lit(False))).select("file_name").distinct()


def subtype_files_regex_parse(lines: DataFrame, subtypes=STUDY_SUBTYPES,
                              first_epoch: int = SUBTYPE_FIRST_EPOCH,
                              last_epoch: int = SUBTYPE_LAST_EPOCH) -> DataFrame:
    """Files with a non-jam line naming a listed subtype anywhere in its raw
    text, parsed only to test the window."""
    named = F.lit(False)
    for name in subtypes:
        named = named | F.col("line").contains(name)
    candidates = _bind_subtype_json(drop_jam_lines(lines).filter(named))
    return (candidates.filter(_parsed_in_window(first_epoch, last_epoch))
            .select("file_name").distinct())


def subtype_pattern(subtypes=STUDY_SUBTYPES) -> str:
    """One raw-text pattern: a listed subtype, then a final 13-digit pubMillis."""
    names = "|".join(sorted(subtypes, key=len, reverse=True))
    return r"(?P<subtype>" + names + r")+(.*)(?P<pubMillis>\d{13})}$"


def subtype_files_regex_only(lines: DataFrame, subtypes=STUDY_SUBTYPES,
                             first_epoch: int = SUBTYPE_FIRST_EPOCH,
                             last_epoch: int = SUBTYPE_LAST_EPOCH,
                             pattern: str | None = None) -> DataFrame:
    """Files with a non-jam line matching one raw-text pattern, no parsing."""
    return (qualifying_lines(lines, pattern or subtype_pattern(subtypes), first_epoch, last_epoch)
            .select("file_name").distinct())


# The file filters by name, each with its defaults.
FILE_FILTERS = {
    "capture_file_filter": matching_files,
    "subtype_files_parsed": subtype_files_parsed,
    "subtype_files_regex_parse": subtype_files_regex_parse,
    "subtype_files_regex_only": subtype_files_regex_only,
}


def file_filter_report(lines: DataFrame, matched: dict[str, DataFrame]) -> DataFrame:
    """Per filter: the files it examined and how many matched (``matched`` holds them)."""
    examined = files_examined(lines).scalar()
    counts = [files.agg(F.lit(name).alias("filter"), F.count(F.lit(1)).alias("files_matched"))
              for name, files in matched.items()]
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    return report.select("filter", examined.alias("files_examined"), "files_matched")
