"""Person-graph jobs over ``person_vertices`` and ``person_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.graph import component_members as _members
from adlens.operators.graph import connected_components
from adlens.operators.joins import attach_component as _attach
from adlens.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "person_vertices"), read_table(spark, tables_dir, "person_edges")


def person_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex and edge endpoint with the smallest ID of its connected component."""
    vertices, edges = _graph(spark, tables_dir)
    return connected_components(vertices, edges, store_input=False)


def attach_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person row with its component label."""
    vertices, edges = _graph(spark, tables_dir)
    labels = connected_components(vertices, edges, store_input=False)
    return _attach(vertices.select("id", "name", "age"), labels).select("id", "name", "age", "component")


def component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's person rows as ``(id, name, age)`` structs sorted by ID."""
    vertices, edges = _graph(spark, tables_dir)
    return _members(vertices.select("id", "name", "age"), edges, store_input=False)


# Reachability by a recursive UNION over both edge directions; each vertex's
# component is the smallest ID it reaches.
PERSON_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM person_edges UNION SELECT dst, src FROM person_edges
), v AS (
  SELECT id FROM person_vertices UNION SELECT src FROM person_edges UNION SELECT dst FROM person_edges
), reach(id, r) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a
)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""

ATTACH_COMPONENT_SQL = f"""
SELECT p.id, p.name, p.age, c.component FROM person_vertices p JOIN ({PERSON_COMPONENTS_SQL}) c ON p.id = c.id
"""

COMPONENT_MEMBERS_SQL = f"""
SELECT component, list({{'id': id, 'name': name, 'age': age}} ORDER BY id) AS members
FROM ({ATTACH_COMPONENT_SQL}) GROUP BY component
"""
