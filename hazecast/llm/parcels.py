"""Pack many small records into one row per (sender, target) pair for shuffling."""

import numpy as np
import pyarrow as pa

from hazecast.llm.arrays import flatten_bytes, runs, to_binary_array


class PackedRecordLayout:
    """A record layout defined by the NumPy dtype of each field.

    A row stores each field of its records as one binary value. This avoids Spark's per-row
    overhead, which is larger than the records themselves, and the columnar layout compresses well.
    """

    def __init__(self, **fields: str):
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["target long", "sender long", *(f"{f} binary" for f in fields)]
        )

    def pack(self, sender: int, targets: np.ndarray, *fields: np.ndarray) -> pa.Table:
        order = np.argsort(targets, kind="stable")
        starts, counts = runs(targets[order])
        routing_columns = {
            "target": targets[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender),
        }
        payload_columns = {
            name: to_binary_array(
                values[order].astype(dtype.base), counts * dtype.itemsize
            )
            for (name, dtype), values in zip(self.fields.items(), fields, strict=True)
        }
        return pa.table(routing_columns | payload_columns)

    def unpack(self, packed: pa.Table) -> list[np.ndarray]:
        """Return an array of each record's sender, followed by one array per field."""
        fields = []
        for name, dtype in self.fields.items():
            data, offsets = flatten_bytes(packed[name].fill_null(b""))
            fields.append(np.frombuffer(data, dtype))
        return [
            np.repeat(packed["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize),
            *fields,
        ]
