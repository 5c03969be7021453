"""DuckDB SQL equivalents of the queries in :mod:`cellreach.plans.gaps` that need no grid traversal."""

from cellreach.plans.inputs_sql import COVERED, SHARED_CTES, edges, people

TOP_UNCOVERED_CELLS = f"""{SHARED_CTES}
    SELECT region, div2_code, (row_number() OVER (area ORDER BY population DESC, h3_index))::INTEGER AS place,
           h3_index, population, population / sum(population) OVER area AS gap_share
    FROM area_cells
    WHERE NOT {COVERED} AND population > 0
    WINDOW area AS (PARTITION BY region, div2_code)
    QUALIFY place <= 10"""

NEIGHBOUR_COVERAGE = f"""{SHARED_CTES},
    corners AS (SELECT id, x1, y1 FROM {edges("(SELECT h3_index AS id, geography FROM population_grid)")}),
    beside AS (
      SELECT cell.id FROM corners AS cell JOIN corners AS other USING (x1, y1)
      WHERE cell.id != other.id AND other.id IN (SELECT h3_index FROM newest_snapshot WHERE explorer_coverage)
      GROUP BY cell.id, other.id HAVING count(*) >= 2)
    SELECT region, div2_code, {people()} AS total, {people(COVERED)} AS covered,
           {people(f"{COVERED} OR h3_index IN (FROM beside)")} AS covered_loose
    FROM area_cells
    GROUP BY region, div2_code"""
