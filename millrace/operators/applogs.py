"""Mobile app-log cleaning: parse the JSON header, require fields, derive a user id.

The whole cleaning is one narrow ``select``/``where`` chain (parse, test,
derive), so it runs in the scan stage and serves batch and streaming alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import is_blank, trim_control

# The 20 header fields every kept record must carry, in output order.
REQUIRED_FIELDS = [
    "sdk_ver", "time_zone", "commit_id", "commit_time", "pid", "app_token", "app_id",
    "device_id", "device_id_type", "release_channel", "app_ver_name", "app_ver_code",
    "os_name", "os_ver", "language", "country", "manufacture", "device_model",
    "resolution", "net_type",
]

# The 11 optional header fields, in output order after the required ones.
OPTIONAL_FIELDS = [
    "account", "app_device_id", "mac", "android_id", "imei", "cid_sn", "build_num",
    "mobile_data_type", "promotion_channel", "carrier", "city",
]

OUTPUT_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS + ["user_id"]

HEADER_SCHEMA = T.StructType([
    T.StructField("header", T.StructType(
        [T.StructField(f, T.StringType()) for f in REQUIRED_FIELDS + OPTIONAL_FIELDS]))
])


def parse_header(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every header field as text; bad JSON or a missing header gives null fields."""
    # Read in an array, with a marker behind it: the parser stops after a complete value, so text
    # behind the object, brackets included, would otherwise go unnoticed.
    marker = uuid.uuid4().hex
    parsed = F.from_json(
        F.concat(F.lit("["), F.col(line), F.lit(f', {{"header": {{"{REQUIRED_FIELDS[0]}": "{marker}"}}}}]')),
        T.ArrayType(HEADER_SCHEMA),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Parse once per line.  Left as a plain projection, the optimizer would
    # rewrite the field tests of a later filter in terms of the parse and
    # repeat it for every field; a one-element explode is a barrier to that.
    once = df.select(*keep, F.explode(F.array(parsed)).alias("_objects"))
    last = F.get("_objects", F.lit(1))["header"][REQUIRED_FIELDS[0]]
    header = F.when((F.size("_objects") == 2) & (last == marker), F.get("_objects", F.lit(0))["header"])
    return once.select(*keep, *[header[f].alias(f) for f in REQUIRED_FIELDS + OPTIONAL_FIELDS])


def all_present(fields: list[str]) -> Column:
    """True when none of ``fields`` is null, empty or whitespace only."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & ~is_blank(F.col(f))
    return cond


def user_id(os_name: Column, android_id: Column, device_id: Column) -> Column:
    """The Android id for Android devices that report one, else the device id.

    The OS name is compared after trimming control characters and spaces;
    case matters.
    """
    android = (trim_control(os_name) == F.lit("android")) & ~is_blank(android_id)
    return F.when(android.eqNullSafe(True), android_id).otherwise(device_id)


def platform(os_name: Column) -> Column:
    """``android`` when the OS name is exactly ``android`` (untrimmed), else ``ios``."""
    return F.when(os_name.eqNullSafe(F.lit("android")), F.lit("android")).otherwise(F.lit("ios"))


def clean_app_logs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records with the 31 header fields, ``user_id`` and ``platform``."""
    fields = parse_header(df, line, keep)
    valid = fields.where(all_present(REQUIRED_FIELDS))
    return valid.select(
        *keep, *REQUIRED_FIELDS, *OPTIONAL_FIELDS,
        user_id(F.col("os_name"), F.col("android_id"), F.col("device_id")).alias("user_id"),
        platform(F.col("os_name")).alias("platform"),
    )
