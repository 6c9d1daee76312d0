"""The outage stream over several landings, stopped after each."""

from pyspark.sql import Window, functions as F

from compare import data_root, normalized
from eodlens.plans import catalog
from eodlens.sources.landed import read_landed
from eodlens.streaming import outages


def test_stops_between_landings_lose_and_repeat_no_outage(spark, tmp_path):
    root = data_root("sf0.01")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    read_landed(spark, root, "watchlist").write.parquet(f"{landing}/watchlist.parquet")
    ticks = read_landed(spark, root, "quote_ticks").where("received_at < timestamp_ntz'2024-12-26'").withColumn("part", F.ntile(3).over(Window.orderBy("received_at")))
    tables = f"{work}/polls", f"{work}/outages"
    written = []
    for part in (1, 2, 3, 3):  # the last landing is delivered twice
        ticks.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{landing}/quote_ticks.parquet")
        outages.run_outage_stream(spark, landing, *tables, f"{work}/checkpoint")
        written.append(outages.read_outages(spark, tables[1]).count())
    assert written == sorted(written) and written[-1] > 0  # finished sessions appear while the stream goes on
    outages.judge_open_sessions(spark, landing, *tables)
    rows = lambda df: normalized([tuple(r) for r in df.where("gap_start < timestamp_ntz'2024-12-26'").collect()])
    assert rows(outages.read_outages(spark, tables[1])) == rows(catalog.quote_stream_outages(spark, root))
