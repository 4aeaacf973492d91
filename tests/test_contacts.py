"""The contact log against a plain walk over all frames in time order."""

import datetime as dt
import random

from skylark.streaming import replay
from skylark.streaming.contacts import read_contact_log, run_contact_log

SCHEMA = ("seq long, received_at timestamp, topic string, kafka_partition int, kafka_offset long, payload_type string, payload binary,"
          "head struct<spacecraft: long, source: long, destination: long, type: long, flag: int, transfer_type: int, time: timestamp>")
MIDNIGHT = dt.datetime(2026, 3, 3)


def frame(seq, seconds, spacecraft=1, source=7, transfer_type=0):
    """A made-up frame, taken ``seconds`` after midnight and received much later."""
    time = None if seconds is None else MIDNIGHT + dt.timedelta(seconds=seconds)
    return (seq, MIDNIGHT + dt.timedelta(days=3), "t", 0, seq, "raw", None, (spacecraft, source, 0, 1, 0, transfer_type, time))


def contacts_of(frames, gap=300):
    found, by_pair = [], {}
    for row in {f[0]: f for f in frames}.values():
        spacecraft, source, *_, kind, time = row[7]
        if kind != 2 and None not in (spacecraft, source, time):
            by_pair.setdefault((spacecraft, source), []).append(time)
    for pair, times in by_pair.items():
        for k, time in enumerate(sorted(times)):
            if k and (time - found[-1][3]).total_seconds() <= gap:
                found[-1][3:] = [time, found[-1][4] + 1]
            else:
                found.append([*pair, time, time, 1])
    return sorted(map(tuple, found))


def log_after(spark, scratch, slices):
    """The log after each slice has arrived as a batch of its own."""
    for rows in slices:
        replay.land(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/in", "tracking_frames")
        run_contact_log(spark, f"{scratch}/in", f"{scratch}/out", landing=True)
        yield sorted(tuple(r) for r in read_contact_log(spark, f"{scratch}/out").collect())


def test_late_frames_correct_the_log(spark, scratch):
    first = [frame(1, 0), frame(2, 600), frame(3, 2000.5), frame(4, -200), frame(5, 100, source=None), frame(6, None), frame(7, 300, transfer_type=2)]
    late = [frame(8, 300), frame(2, 600), frame(9, 2300.500001), frame(10, 2000.5, transfer_type=None), frame(11, -90_000)]
    before, after = log_after(spark, scratch, [first, late])
    assert before == contacts_of(first) and [r[4] for r in before] == [2, 1, 1]
    # The late frame at 300 s is exactly five minutes from both neighbours; the one at 2300.500001 s is just too far away.
    assert after == contacts_of(first + late) and [r[4] for r in after] == [1, 4, 2, 1]


def test_order_of_arrival_does_not_matter(spark, scratch):
    rng = random.Random(3)
    frames = [frame(k, rng.randrange(-100_000, 100_000), rng.choice([1, 2]), rng.choice([7, 7, 7, 8])) for k in range(900)]
    *_, log = log_after(spark, scratch, [frames[:300], frames[300:600], frames[200:]])
    assert log == contacts_of(frames) and len(log) > 100 and max(r[4] for r in log) > 5
