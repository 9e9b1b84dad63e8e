"""Tests that task functions are pickled by value, so executors don't need this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from marketloom.functions.markup import read_links, read_pairs, read_table
from marketloom.models.clipping import _clip_locally
from marketloom.models.components import _accumulate_gram_matrix
from marketloom.operators.graph import _contract_batches
from marketloom.streaming.series_state import (
    _preaggregate_batches,
    _update_series_state,
)

_UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['marketloom'] = None; pickle.load(sys.stdin.buffer)"


@pytest.mark.parametrize(
    "function",
    [
        read_links,
        read_pairs,
        read_table,
        _clip_locally,
        _accumulate_gram_matrix,
        _contract_batches,
    ]
    + [_preaggregate_batches, _update_series_state],
)
def test_task_function_unpickles_without_package(function):
    subprocess.run(
        [sys.executable, "-c", _UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(function),
        check=True,
    )
