"""Complete sets of marts, of which readers see one.

Every build writes a new set beside the others. Publishing it is one step: a
new, empty file whose name says which set counts from now on. So readers never
see half a build, and a former set can be published again without a rebuild.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from webmart.sources import files


class MartStore:
    """Sets of marts under ``root``: ``sets/<set>/<mart>`` and ``published/<number>-<set>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, marts: dict[str, DataFrame], name: str = "set") -> str:
        """Store a new set and return its id, which starts with ``name``. Nobody sees it yet."""
        own = f"{name}.{uuid.uuid4().hex[:12]}"
        for mart, rows in marts.items():
            rows.write.parquet(self._path(own, mart))
        return own

    def publish(self, own: str) -> None:
        """Switch readers to a set, all marts at once."""
        folder = os.path.join(self.root, "published")
        files.make_folder(self.spark, folder)
        number = len(files.list_names(self.spark, folder))
        while not files.create(self.spark, os.path.join(folder, f"{number:09d}-{own}")):
            number += 1

    def published(self) -> list[str]:
        """All sets that were ever published, the current one last."""
        names = files.list_names(self.spark, os.path.join(self.root, "published"))
        sets = [name.split("-", 1)[1] for name in names if name[:9].isdigit()]
        return list(dict.fromkeys(reversed(sets)))[::-1]

    def read(self, mart: str, own: str | None = None) -> DataFrame | None:
        """A mart of the current set, or of the given one; None if nothing was published."""
        own = own or next(reversed(self.published()), None)
        return self.spark.read.parquet(self._path(own, mart)) if own else None

    def empty_former_sets(self) -> None:
        """Overwrite all sets but the current one with no rows, for data that must not be kept."""
        current = next(reversed(self.published()), None)
        for own in files.list_names(self.spark, os.path.join(self.root, "sets")):
            for mart in files.list_names(self.spark, os.path.join(self.root, "sets", own)) if own != current else ():
                if files.exists(self.spark, os.path.join(self._path(own, mart), "_SUCCESS")):
                    former = self.spark.read.parquet(self._path(own, mart))
                    self.spark.createDataFrame([], former.schema).write.mode("overwrite").parquet(self._path(own, mart))

    def _path(self, own: str, mart: str) -> str:
        return os.path.join(self.root, "sets", own, mart)
