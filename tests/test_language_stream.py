import pytest
from pyspark.sql import functions as F

from tagpulse.plans import relay_reports as RR
from tagpulse.sources.tables import read_table
from tagpulse.streaming import languages as LA
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_arrival_order_gives_the_same_boards(spark, data_root, scratch, scale):
    base = f"{data_root}/{scale}"
    lines = read_table(spark, base, "relay_lines").withColumn("is_line", F.lit(True)).drop("batch_id")
    origins = read_table(spark, base, "relay_origins").withColumn("is_line", F.lit(False)).drop("post_id")
    both = lines.unionByName(origins, allowMissingColumns=True)
    part = F.pmod(F.hash("stream_id", "line_no", "is_line"), F.lit(3))
    step = LA.LanguageStep(spark, scratch)
    for epoch in (0, 1, 1, 2):  # epoch 1 is tried twice
        step(both.where(part == epoch), epoch)
    assert_same(LA.language_boards(spark, scratch), RR.LANGUAGE_BOARDS_SQL, base)
