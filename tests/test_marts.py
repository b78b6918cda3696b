"""Published mart, merge of later batches, quality suite and BI extracts."""

from __future__ import annotations

import os
import tempfile

import pytest

from opsdecide.operators import mart
from opsdecide.sources.delimited import read_delimited


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="mart-test-", dir="/tmp")


def test_read_delimited_sniffs_separator_and_encoding(spark):
    folder = _fresh()
    path = os.path.join(folder, "upload.csv")
    with open(path, "wb") as f:
        f.write("nombre;edad;ciudad\nJosé;34;Córdoba\nAna;;Rosario\n".encode("latin-1"))
    df = read_delimited(spark, path)
    assert df.columns == ["nombre", "edad", "ciudad"]
    assert sorted(tuple(r) for r in df.collect()) == [("Ana", None, "Rosario"), ("José", 34, "Córdoba")]
