"""Split documents into rows to learn from and rows to test on."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int) -> Column:
    """True for about one in ``parts`` documents, which are kept from learning; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))
