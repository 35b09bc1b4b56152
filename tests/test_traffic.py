import glob
import os

import pytest
from lakeside.streaming.traffic import start_totals, totals_sink

# Made-up log lines for the test: a leading zero in the phone, varying width, empty fields, a
# trailing tab and a tie on the total.
GOLDEN = [
    "1\t0137\tmac\tip\ta.example\t10\t100\t200",
    "2\t0137\tmac\tip\t\t\t5\t50\t200\t",
    "3\t0138\tmac\tip\t7\t158\t200",
]
BAD = ["642", "", "4\t0139\tmac\tip\t 12\t3\t200", "5\t0139\tmac\tip\t12\tn/a\t200",
       "6\t0139\tmac\tip\t99999999999999999999\t1\t200", "a\tb"]


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value STRING")


def _text(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out.append(fh.read())
    return "".join(out)


def test_stream_survives_restart_without_double_counting(spark, tmp_path):
    source = tmp_path / "logs"
    source.mkdir()
    sink = totals_sink(spark, str(tmp_path / "sink"))
    checkpoint, aside = str(tmp_path / "ck"), str(tmp_path / "aside")
    batches = [GOLDEN[:1] + BAD[:2], GOLDEN[1:2], GOLDEN[2:] + GOLDEN[:1]]

    def run():
        for q in start_totals(spark, str(source), sink, aside, checkpoint, compact_every=2):
            q.awaitTermination()

    for i, batch in enumerate(batches):
        (source / f"part-{i}.txt").write_text("\n".join(batch) + "\n", encoding="utf-8")
        run()
        run()  # a restart with nothing new changes nothing
    got = {tuple(r) for r in sink.read().collect()}
    assert got == {("0137", 25, 250, 275), ("0138", 7, 158, 165)}
    assert sorted(r.line for r in spark.read.parquet(aside).collect()) == ["", "642"]
