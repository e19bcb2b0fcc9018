"""Sending the same code to the tasks of many short jobs."""

import gc
import io
import pickle
from collections.abc import Callable
from functools import partial
from types import FunctionType
from typing import Any

from pyspark import cloudpickle


class TaskSerializer:
    """Pickling this package's code takes far longer than pickling a pass's data, so the code is pickled only once."""

    def __init__(self) -> None:
        self._numbers: dict[Callable, int] = {}
        self._code = cloudpickle.dumps([])

    def packed(self, function: Callable[[Any], Any]) -> Callable[[Any], Any]:
        """The same function, cheap to send. What changes between jobs must be bound as arguments, not closed over."""
        n_known, data = len(self._numbers), io.BytesIO()
        _DataPickler(data, self._numbers).dump(function)
        if len(self._numbers) > n_known:
            self._code = cloudpickle.dumps(list(self._numbers))
        return partial(_deserialize_and_call, self._code, data.getvalue())


class _DataPickler(pickle.Pickler):
    def __init__(self, file: io.BytesIO, numbers: dict[Callable, int]):
        super().__init__(file)
        self._numbers = numbers

    def persistent_id(self, value: object) -> int | None:
        return (
            self._numbers.setdefault(value, len(self._numbers))
            if isinstance(value, (FunctionType, type))
            else None
        )


def _deserialize_and_call(code: bytes, data: bytes, argument: Any) -> Any:
    class DataUnpickler(pickle.Unpickler):
        persistent_load = pickle.loads(code).__getitem__

    # A worker looks for garbage among all its objects after every task, which can take as long as a pass. Nearly all
    # belong to imported modules, so they are exempted; only once, so that the garbage of later tasks is still freed.
    if not gc.get_freeze_count():
        gc.freeze()
    return DataUnpickler(io.BytesIO(data)).load()(argument)
