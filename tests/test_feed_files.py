import json
import os
import random
import re

from tagpulse.streaming import feed_files as FF
from tagpulse.streaming.readers import setting

NOW = {"availableNow": True}


def made_up_file(rng):
    """Feed lines with every kind of line end; some are damaged on purpose."""
    lines = [json.dumps({"text": f"post {rng.random()} é\n#a", "n": "x" * rng.randrange(90)}, ensure_ascii=False).encode() for _ in range(40)]
    lines += [b"", b"", b"  ", b'{"Text": "a"}', b'{"text": 1}', b"42", b'{"text": "cut', b'{"text": "\xff"}', '{"text": " \x85 kept"}'.encode()]
    rng.shuffle(lines)
    return b"".join(line + rng.choice([b"\n", b"\r\n", b"\r"]) for line in lines)


def plain_relay(data):
    """Accepted and rejected lines of one file, by the rules in plain Python."""
    accepted, rejected = [], []
    for number, line in enumerate(re.split(rb"\r\n|\n|\r", data)[:-1], 1):
        try:
            record = json.loads(line.decode()) if line else {}
        except ValueError:
            record = None
        if isinstance(record, dict) and isinstance(record.get("text"), str):
            accepted.append((number, len(accepted) + 1, record["text"]))
        elif not isinstance(record, dict) or "text" in record:
            rejected.append((number, line))
    return accepted, rejected


def test_plain_files_read_in_blocks_and_after_a_restart(spark, scratch):
    rng = random.Random(1)
    files = {conn: made_up_file(rng) for conn in (11, 2, 30)}
    os.mkdir(f"{scratch}/in")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"), setting(spark, "spark.sql.files.openCostInBytes", "1"):
        for conns in ((30,), (2, 11)):
            for conn in conns:
                with open(f"{scratch}/in/{conn}.txt", "wb") as file:
                    file.write(files[conn])
            FF.start_file_relay(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", NOW).awaitTermination()
    accepted, rejected = ({(r[0], r[1], *map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r[2:])) for r in f(spark, f"{scratch}/out").collect()}
                          for f in (FF.accepted_lines, FF.rejected_lines))
    expected = {conn: plain_relay(data) for conn, data in files.items()}
    assert accepted == {(conn, *x) for conn, (found, _) in expected.items() for x in found}
    assert {(conn, number, line) for conn, number, _, line in rejected} == {(conn, *x) for conn, (_, found) in expected.items() for x in found}
