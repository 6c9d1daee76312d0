"""Exact round trips: typed rows rendered back into landed documents with
Spark, then ingested again. The rendered documents are made up for the
tests from the sample archive's typed rows."""

from pyspark.sql import functions as F

from compare import data_root, normalized
from eodlens.plans import catalog, envelope_ingest

FIELDS = ["證券代號", "證券名稱", "外陸資買賣超股數(不含外資自營商)", "投信買賣超股數"]


def test_flow_envelopes_round_trip(spark):
    flows = catalog._flows(spark, data_root("sf0.01"))
    # About a third of the segments list their columns in another order; null nets are
    # written as "--"; numbers carry thousands separators.
    def cell(c):
        return F.coalesce(F.format_number(F.col(c), 0), F.lit("--"))
    permuted = F.pmod(F.xxhash64("segment"), F.lit(3)) == 0
    row = F.when(permuted, F.array(cell("trust_net"), F.col("security_code"), cell("foreign_net"),
                                   F.col("security_name"))) \
        .otherwise(F.array(F.col("security_code"), F.col("security_name"), cell("foreign_net"),
                           cell("trust_net")))
    fields = F.when(permuted, F.array(*[F.lit(FIELDS[i]) for i in (3, 0, 2, 1)])) \
        .otherwise(F.array(*[F.lit(f) for f in FIELDS]))
    docs = (flows.groupBy("trade_date", "segment", "report_id")
            .agg(F.sort_array(F.collect_list(F.struct("security_code", row.alias("r"), fields.alias("f"))))
                 .alias("rows"))
            .select(F.col("report_id"), F.date_format("trade_date", "yyyyMMdd").alias("request_date"),
                    "segment", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
                    F.to_json(F.struct(F.lit("OK").alias("stat"), F.size("rows").alias("total"),
                                       F.col("rows")[0]["f"].alias("fields"),
                                       F.transform("rows", lambda x: x["r"]).alias("data"))).alias("body")))
    back = envelope_ingest.security_flows(docs)
    cols = ["trade_date", "security_code", "security_name", "foreign_net", "trust_net", "segment", "report_id"]
    assert normalized([tuple(r) for r in back.select(cols).collect()]) == \
        normalized([tuple(r) for r in flows.select(cols).collect()])
