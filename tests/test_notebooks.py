"""Notebook parsing and audit on hand-built notebook files."""

from __future__ import annotations

import json
import os
import tempfile

from opsdecide.operators import notebooks as nb


def _write(folder, name, content):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(content)


def test_cells_and_audit(spark):
    folder = tempfile.mkdtemp(prefix="nb-", dir="/tmp")
    # Notebooks made up for the test: text fields as lists and as strings, an error and a plot.
    good = {"cells": [
        {"cell_type": "markdown", "source": ["# Ausentismo\n", "Resumen\n"]},
        {"cell_type": "code", "source": "df = load()", "execution_count": 1, "outputs": []},
        {"cell_type": "code", "source": ["plot(df)"], "execution_count": 2,
         "outputs": [{"output_type": "display_data", "data": {"image/png": "iVBOR", "text/plain": "<Figure>"}}]},
        {"cell_type": "markdown", "source": "## Detalle"},
        {"cell_type": "code", "source": "1/0", "execution_count": 3,
         "outputs": [{"output_type": "error", "ename": "ZeroDivisionError", "evalue": "division by zero"}]},
    ], "nbformat": 4}
    code_only = {"cells": [{"cell_type": "code", "source": "x = 1", "outputs": [
        {"output_type": "stream", "text": ["ok\n"]}]}]}
    _write(folder, "a.ipynb", json.dumps(good))
    _write(folder, "b.ipynb", json.dumps(code_only))
    _write(folder, "c.ipynb", "{not json")
    cells = nb.notebook_cells(nb.read_notebook_files(spark, folder))
    rows = {(os.path.basename(r.path), r.cell_index): r for r in cells.collect()}
    assert rows[("a.ipynb", 0)].source == "# Ausentismo\nResumen\n"
    assert rows[("a.ipynb", 2)].has_plot and rows[("a.ipynb", 4)].has_error
    assert rows[("b.ipynb", 0)].output_text == "ok\n"
    assert rows[("c.ipynb", None)].error == "not a notebook"
    audit = {os.path.basename(r.path): r for r in nb.notebook_audit(cells).collect()}
    a = audit["a.ipynb"]
    assert a.title == "Ausentismo" and a.headings == ["Ausentismo", "Detalle"]
    assert (a.cells, a.code_cells, a.markdown_cells, a.code_without_output, a.error_cells, a.plot_cells) == \
        (5, 3, 2, 1, 1, 1)
    assert a.flags == ["code_without_output", "errors"]
    assert audit["b.ipynb"].flags == ["no_markdown", "little_markdown"]
    assert audit["c.ipynb"].error == "not a notebook"
