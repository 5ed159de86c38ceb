"""Origins of tables through loops of records; points in polygons; releases without small groups."""

import json
import random
from collections import Counter, deque

from boletim.operators import geography, origins, privacy
from boletim.plans import governance
from boletim.sources import tables
from boletim.sources.storage import run_folder


def distances(records):
    """Breadth-first search from every output, in plain Python."""
    sources = {}
    for step, source, output in records:
        sources.setdefault(output, set()).add(source)
    found = {}
    for entity in sources:
        seen, queue = {entity: 0}, deque([entity])
        while queue:
            here = queue.popleft()
            for origin in sources.get(here, ()):
                if origin not in seen:
                    seen[origin] = seen[here] + 1
                    queue.append(origin)
        found |= {(entity, origin): d for origin, d in seen.items()}
    return found


def test_origins_end_in_loops_and_keep_the_shortest_way(spark):
    # Made-up records: a chain, a shortcut, a loop of three, a step that reads its own output, a repeat.
    records = [("parse", "raw", "a"), ("merge", "a", "b"), ("merge", "b", "c"), ("merge", "c", "a"), ("publish", "a", "c"), ("merge", "d", "d"), ("parse", "raw", "a")]
    rows = [(i, *r, None if i == 6 else f"v{i}", f"2020-01-0{i + 1}") for i, r in enumerate(records)]
    steps = spark.createDataFrame(rows, "record_id long, step string, input string, output string, version string, recorded_at string")
    got = origins.data_origins(steps, run_folder(spark, "test_origins") + "/pairs").collect()
    assert {(r.entity, r.origin): r.distance for r in got} == distances(records) and len(got) == len(distances(records))
    by_origin = {r.origin: (r.is_source, r.steps, r.version) for r in got}
    assert by_origin["raw"] == (True, [], None) and by_origin["a"] == (False, ["merge", "parse"], None)
    assert by_origin["c"] == (False, ["merge", "publish"], "v4") and by_origin["d"] == (False, ["merge"], "v5")
    assert origins.data_origins(steps.where("false"), run_folder(spark, "test_origins") + "/pairs").count() == 0


def test_origins_of_the_recorded_pipeline(spark, sf001):
    steps = tables.read_table(spark, sf001, tables.STEPS).collect()
    got = {(r.entity, r.origin): r.distance for r in governance.data_origins(spark, sf001).collect()}
    assert got == distances([(r.step, r.input, r.output) for r in steps])


def crossings(rings, x, y):
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
                odd = not odd
    return odd


def test_points_meet_only_the_areas_that_hold_them(spark):
    draw = random.Random(7)
    shapes = {}
    for code in range(30):
        x, y = draw.uniform(-52, -48), draw.uniform(-24, -20)
        ring = [[x + draw.uniform(-1, 1), y + draw.uniform(-1, 1)] for _ in range(draw.randint(3, 9))]
        hole = [[x + draw.uniform(-0.2, 0.2), y + draw.uniform(-0.2, 0.2)] for _ in range(3)]
        shapes[str(code)] = [ring + ring[:1], hole + hole[:1]]
    texts = [(code, json.dumps({"type": "Polygon", "coordinates": rings})) for code, rings in shapes.items()]
    # Made-up texts that are no polygon.
    texts += [("p", '{"type":"Point","coordinates":[1,2]}'), ("n", None), ("t", "POLYGON((0 0,1 1,1 0,0 0))"), ("e", '{"type":"Polygon","coordinates":[]}')]
    areas = geography.municipality_areas(spark.createDataFrame(texts, "CO_MUNICIPIO string, geometry string"))
    assert {r.codigo_municipio for r in areas.collect()} == set(shapes)
    points = [(i, draw.uniform(-25, -19), draw.uniform(-53, -47)) for i in range(2000)]
    frame = spark.createDataFrame(points, "id int, latitude double, longitude double")
    got = {r.id: r.found_in for r in geography.areas_of_points(frame, areas, "id").collect()}
    expected = {i: sorted(c for c, rings in shapes.items() if crossings(rings, x, y)) for i, y, x in points}
    assert got == {i: codes for i, codes in expected.items() if codes}


def test_released_groups_are_never_small(spark, sf01):
    exam = tables.exam(spark, sf01)
    candidates = exam.select("NU_INSCRICAO", "ano").distinct().count()
    for k in (1, 3, 40):
        rows = privacy.k_anonymous_release(exam, k).collect()
        groups = Counter((r.ano, r.co_escola, r.sexo, r.idade) for r in rows)
        assert min(groups.values()) >= k and len(rows) <= candidates
        assert k > 1 or len(rows) == candidates
