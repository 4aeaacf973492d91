"""Dimensions built from configuration-service replies.

The configuration service is archived as a table of JSON replies
(``config_docs``), one full snapshot per ``version``. Each builder below parses
one endpoint's replies with a declared schema and yields a small, versioned
dimension table. A snapshot replaces the whole configuration: nothing from an
older version survives into a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEX = r"^[0-9A-Fa-f]+$"

SPACECRAFT_LIST = T.StructType([T.StructField("data", T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("spacecraftId", T.StringType()),
        T.StructField("spaceIdentificationWord", T.StringType()),
    ]))),
]))])

PARAMETER_LIST = T.StructType([T.StructField("data", T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("paramCode", T.StringType()),
        T.StructField("paramName", T.StringType()),
        T.StructField("paramLowerLimit", T.DoubleType()),
        T.StructField("paramUpperLimit", T.DoubleType()),
    ]))),
]))])

MISSIONS = T.StructType([T.StructField("data", T.MapType(
    T.StringType(), T.ArrayType(T.StructType([
        T.StructField("spaceIdentificationWord", T.StringType()),
    ]))))])

_SEND = T.StructType([
    T.StructField("protocol", T.StringType()),
    T.StructField("dataProtocol", T.StringType()),
    T.StructField("localPort", T.StringType()),
    T.StructField("remotePort", T.StringType()),
])
STATIONS = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("addressCode", T.StringType()),
    T.StructField("nodeName", T.StringType()),
    T.StructField("addressIps", T.ArrayType(T.StructType([T.StructField("send", _SEND)]))),
])))])

ID_LIST = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
])))])

def hex_to_long(text: Column) -> Column:
    """Hexadecimal text (either case, surrounding blanks ignored) as a number;
    null when it is not hexadecimal or does not fit 63 bits."""
    t = F.trim(text)
    return F.when(t.rlike(HEX) & F.regexp_replace(t, "^0+", "").rlike("^([0-7]?.{0,15})$"),
                  F.conv(t, 16, 10).cast("bigint"))


def _replies(config_docs: DataFrame, endpoint: str, schema: T.StructType) -> DataFrame:
    return (config_docs.filter(F.col("endpoint") == endpoint)
            .select("doc_id", "version", "fetched_at", "subject",
                    F.from_json("body", schema).alias("doc")))


# ---------------------------------------------------------------- versions

def config_versions(config_docs: DataFrame) -> DataFrame:
    """One row per snapshot: ``version`` and the interval ``[valid_from, valid_to)``
    of receive times it governs. A snapshot takes effect when its first reply
    is fetched and gives way to the first fetch of any later version, whatever
    the order of fetches; records received before the first snapshot use the
    smallest version."""
    firsts = config_docs.groupBy("version").agg(F.min("fetched_at").alias("valid_from"))
    # One row per snapshot, so ordering them globally is cheap. The first
    # snapshot is open towards the past, the last one towards the future.
    w = Window.orderBy("version")
    return (firsts
            .withColumn("valid_to", F.min("valid_from").over(w.rowsBetween(1, Window.unboundedFollowing)))
            .withColumn("valid_from", F.when(F.row_number().over(w) > 1, F.col("valid_from"))))


def with_config_version(df: DataFrame, config_docs: DataFrame, ts_col: str = "received_at",
                        out: str = "config_version") -> DataFrame:
    """Attach the configuration version in effect at ``ts_col``.

    There is one row per snapshot, so every task gets all of them.
    """
    versions = config_versions(config_docs).withColumnRenamed("version", out)
    start, end, at = F.col("valid_from"), F.col("valid_to"), F.col(ts_col)
    holds = (start.isNull() | (at >= start)) & (end.isNull() | (at < end))
    return df.join(F.broadcast(versions), holds, "left").drop("valid_from", "valid_to")


# ---------------------------------------------------------------- dimensions

def spacecraft_dim(config_docs: DataFrame) -> DataFrame:
    """Configured spacecraft per version: ``version, spacecraft, spacecraft_id, has_parameters``.

    A spacecraft without a parameter list still counts as configured. When a
    word appears twice in one list the later entry wins.
    """
    entries = (_replies(config_docs, "spacecraft_list", SPACECRAFT_LIST)
               .select("version", F.posexplode("doc.data.list").alias("pos", "e"))
               .select("version", "pos",
                       hex_to_long(F.col("e.spaceIdentificationWord")).alias("spacecraft"),
                       F.col("e.spacecraftId").alias("spacecraft_id"))
               .filter(F.col("spacecraft").isNotNull()))
    entries = (entries.groupBy("version", "spacecraft")
               .agg(F.max_by("spacecraft_id", "pos").alias("spacecraft_id")))
    with_params = (_replies(config_docs, "parameter_list", PARAMETER_LIST)
                   .filter(F.col("doc.data.list").isNotNull())
                   .select("version", F.col("subject").alias("spacecraft_id"))
                   .distinct()
                   .withColumn("has_parameters", F.lit(True)))
    return (entries.join(with_params, ["version", "spacecraft_id"], "left")
            .select("version", "spacecraft", "spacecraft_id",
                    F.coalesce("has_parameters", F.lit(False)).alias("has_parameters")))


def parameter_limit_entries(config_docs: DataFrame) -> DataFrame:
    """Every entry of every parameter list reply, with how often its code
    occurs in that reply (``copies``)."""
    entries = (_replies(config_docs, "parameter_list", PARAMETER_LIST)
               .select("doc_id", "version", F.col("subject").alias("spacecraft_id"),
                       F.posexplode("doc.data.list").alias("pos", "e"))
               .filter(F.col("e").isNotNull())
               .select("doc_id", "version", "spacecraft_id", "pos",
                       F.col("e.paramCode").alias("code"),
                       F.col("e.paramLowerLimit").alias("lower_limit"),
                       F.col("e.paramUpperLimit").alias("upper_limit")))
    w = Window.partitionBy("doc_id", "code")
    return entries.withColumn("copies", F.count(F.lit(1)).over(w))


def parameter_limits_dim(config_docs: DataFrame) -> DataFrame:
    """Limits per ``version, spacecraft, code``. Codes listed twice in one reply
    are configuration errors (see :func:`parameter_limit_errors`) and are left out."""
    entries = parameter_limit_entries(config_docs).filter(
        (F.col("copies") == 1) & F.col("code").isNotNull())
    sc = spacecraft_dim(config_docs).select("version", "spacecraft_id", "spacecraft")
    return (entries.join(sc, ["version", "spacecraft_id"])
            .select("version", "spacecraft", "code", "lower_limit", "upper_limit"))


def parameter_limit_errors(config_docs: DataFrame) -> DataFrame:
    """Configuration errors: codes listed more than once in one parameter list."""
    return (parameter_limit_entries(config_docs).filter(F.col("copies") > 1)
            .groupBy("doc_id", "version", "spacecraft_id", "code")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("error", F.lit("duplicate_code")))


def mission_dim(config_docs: DataFrame) -> DataFrame:
    """Mission-to-spacecraft pairs per version; non-hexadecimal entries are dropped."""
    return (_replies(config_docs, "missions", MISSIONS)
            .select("version", F.explode("doc.data").alias("mission_hex", "members"))
            .select("version", hex_to_long(F.col("mission_hex")).alias("mission"),
                    F.explode("members").alias("m"))
            .select("version", "mission",
                    hex_to_long(F.col("m.spaceIdentificationWord")).alias("spacecraft"))
            .filter(F.col("mission").isNotNull() & F.col("spacecraft").isNotNull())
            .distinct())


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(F.regexp_replace(c, r"\s", " ")) == "")


def station_dim(config_docs: DataFrame) -> DataFrame:
    """Stations per version: ``address`` (hex), ``name`` and ``data_protocol``.

    The protocol is that of the last ``send`` entry whose four fields are all
    non-blank, kept as text; a station listed twice keeps its later entry.
    """
    def complete(x: Column) -> Column:
        s = x["send"]
        return ~(_blank(s["protocol"]) | _blank(s["dataProtocol"])
                 | _blank(s["localPort"]) | _blank(s["remotePort"]))

    stations = (_replies(config_docs, "stations", STATIONS)
                .select("version", F.posexplode("doc.data").alias("pos", "s"))
                .filter(F.col("s").isNotNull())
                .select("version", "pos",
                        hex_to_long(F.col("s.addressCode")).alias("address"),
                        F.col("s.nodeName").alias("name"),
                        F.try_element_at(F.filter(F.col("s.addressIps"), complete), F.lit(-1))
                        ["send"]["dataProtocol"].alias("data_protocol"))
                .filter(F.col("address").isNotNull()))
    return (stations.groupBy("version", "address")
            .agg(F.max_by(F.struct("name", "data_protocol"), "pos").alias("s"))
            .select("version", "address", "s.name", "s.data_protocol"))


def _id_dim(config_docs: DataFrame, endpoint: str, value_name: str) -> DataFrame:
    return (_replies(config_docs, endpoint, ID_LIST)
            .select("version", F.posexplode("doc.data").alias("pos", "e"))
            .filter(F.col("e").isNotNull() & F.col("e.name").isNotNull())
            .select("version", "pos", F.col("e.name").alias("name"),
                    hex_to_long(F.col("e.id")).alias(value_name))
            .groupBy("version", "name")
            .agg(F.max_by(value_name, "pos").alias(value_name)))


def satellite_catalog_dim(config_docs: DataFrame) -> DataFrame:
    """Catalogue number to spacecraft identification word, per version."""
    return _id_dim(config_docs, "satellite_ids", "spacecraft")


def device_dim(config_docs: DataFrame) -> DataFrame:
    """Device code to station source address, per version."""
    return _id_dim(config_docs, "device_ids", "source")


def limit_changes(limits: DataFrame, versions: DataFrame) -> DataFrame:
    """Limits added, removed or changed between consecutive versions.

    ``versions`` lists every configuration version (a version with no limits
    at all still removes the previous ones). Nulls compare equal.
    """
    # The version list is one row per snapshot, so a global ordering is cheap.
    pairs = (versions.select("version").distinct()
             .withColumn("prev", F.lag("version").over(Window.orderBy("version")))
             .filter(F.col("prev").isNotNull()))
    cur = limits.join(F.broadcast(pairs), "version").drop("prev").withColumn("_cur", F.lit(True))
    prev = (limits.withColumnRenamed("version", "prev")
            .join(F.broadcast(pairs), "prev").drop("prev")
            .withColumnRenamed("lower_limit", "prev_lower")
            .withColumnRenamed("upper_limit", "prev_upper")
            .withColumn("_prev", F.lit(True)))
    both = cur.join(prev, ["version", "spacecraft", "code"], "full_outer")
    change = (F.when(F.col("_prev").isNull(), F.lit("added"))
              .when(F.col("_cur").isNull(), F.lit("removed"))
              .when(~(F.col("lower_limit").eqNullSafe(F.col("prev_lower"))
                      & F.col("upper_limit").eqNullSafe(F.col("prev_upper"))), F.lit("changed")))
    return (both.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("version", "spacecraft", "code", "change"))
