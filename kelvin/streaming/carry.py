"""Values carried from one micro-batch to the next, stored per batch id.

A watermark that spans every key (the largest event time seen so far) can't
live in per-key state. ``foreachBatch`` jobs keep it here instead: batch ``b``
reads what the latest batch before ``b`` stored and stores its own value under
``b``. A retried or restarted batch reads the same predecessor and writes the
same value, so it produces the same rows.

Values are small JSON documents written through Hadoop's file system API, so
the folder may be on any store Spark can write (the checkpoint root).
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class BatchCarry:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(self._folder)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = jvm

    def _ids(self) -> list[int]:
        if not self._fs.exists(self._path):
            return []
        ids = []
        for st in self._fs.listStatus(self._path):
            name = st.getPath().getName()
            if name.endswith(".json") and not name.startswith("_"):
                ids.append(int(name[: -len(".json")]))
        return sorted(ids)

    def before(self, batch_id: int, default: Any = None) -> Any:
        """The value stored by the latest batch before ``batch_id``.

        Normally that is ``batch_id - 1``, found without listing the folder;
        the folder is listed only when batches were skipped.
        """
        direct = self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{batch_id - 1}.json")
        if batch_id > 0 and self._fs.exists(direct):
            return self._read(direct)
        earlier = [i for i in self._ids() if i < batch_id]
        if not earlier:
            return default
        return self._read(self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{earlier[-1]}.json"))

    def _read(self, p) -> Any:
        stream = self._fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def store(self, batch_id: int, value: Any) -> None:
        """Store ``value`` for ``batch_id`` (written to a temporary name, then renamed)."""
        final = self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{batch_id}.json")
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/_tmp_{batch_id}.json")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final):
            self._fs.delete(final, False)
        self._fs.rename(tmp, final)

    def latest(self, default: Any = None) -> Any:
        ids = self._ids()
        return self.before(ids[-1] + 1, default) if ids else default
