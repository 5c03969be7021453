"""Operations on lines encoded as WKT coordinate lists, such as ``0 0, 1 0, 1 1``."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, substring_index


def _merge_line_group(lines: list[str]) -> list[str]:
    tail_by_start = dict(line.split(", ", 1) for line in lines)
    end_vertices = {line.rpartition(", ")[2] for line in lines}
    merged_lines = []
    # Merge open lines first, from vertices with no incoming line. Rings use their lexicographically smallest start.
    for vertex in sorted(
        tail_by_start, key=lambda start: (start in end_vertices, start)
    ):
        parts = [vertex]
        while vertex in tail_by_start:
            parts.append(tail_by_start.pop(vertex))
            vertex = parts[-1].rpartition(", ")[2]
        if len(parts) > 1:
            merged_lines.append(", ".join(parts))
    return merged_lines


def _merge_lines_batch(groups: pa.Array) -> pa.Array:
    return pa.array(
        [_merge_line_group(lines) for lines in groups.to_pylist()],
        pa.list_(pa.string()),
    )


def merge_lines(lines: Column | str) -> Column:
    """Merge the lines in an array wherever one ends at the start of another. Start vertices must be unique."""
    return arrow_udf(_merge_lines_batch, "array<string>")(lines)


def is_closed(line: Column) -> Column:
    """Return whether a line's first and last vertices are equal."""
    return substring_index(line, ", ", 1) == substring_index(line, ", ", -1)
