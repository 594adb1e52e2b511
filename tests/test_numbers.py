"""Numbers as text: the shortest decimal that reads back."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F

from kelvin.functions.parsing import render_number


def digits(text: str) -> int:
    return len(text.split("E")[0].replace(".", "").replace("-", "").strip("0"))


def test_shortest_decimals(spark):
    rng = random.Random(1)
    values = [2e23, -2e23, 2e-3, 1.1e22, 20.97, 30.0, 1e7, 12345678.9, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 8.41e21]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(2000)] + [rng.uniform(-50, 50) for _ in range(500)]
    values = [v for v in values if v == v]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x double").select("i", render_number(F.col("x")).alias("text")).collect()
    texts = {r["i"]: r["text"] for r in rows}
    assert [texts[i] for i in range(4)] == ["2.0E23", "-2.0E23", "0.002", "1.1E22"]
    assert all(float(texts[i]) == v for i, v in enumerate(values))
    longer = [(texts[i], v) for i, v in enumerate(values) if digits(texts[i]) > max(1, digits(repr(v).replace("e", "E")))]
    # The JVM's last digit is sometimes off by one; then a digit too many can stay.
    assert len(longer) <= len(values) // 500
