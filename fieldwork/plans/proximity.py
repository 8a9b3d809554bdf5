"""Proximity (contact-tracing) jobs over ``persons`` and ``activations``.

Two rows are *near* when both have coordinates and their squared Euclidean distance is at
most radius^2 (36 by default), computed exactly in 64-bit integers. All joins go through
the point-level grid join of :mod:`fieldwork.operators.spatial`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.timeparts import utc_date
from fieldwork.operators import chains, crowds, exposure, graph, spatial
from fieldwork.operators.quality import write_clean_and_quarantine
from fieldwork.operators.sampling import sample_exact
from fieldwork.session import output_path
from fieldwork.sources import read_table, write_csv, write_lines
from fieldwork.sources.files import read_csv
from fieldwork.sources.schemas import HANDSHAKE

RADIUS = spatial.DEFAULT_RADIUS


def _persons(spark, data_dir):
    return read_table(spark, data_dir, "persons")


def _activations(spark, data_dir):
    return read_table(spark, data_dir, "activations")


def radius_pairs(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Distinct (activated_id, person_id) pairs within ``radius``, self-pairs included."""
    return spatial.radius_join(_activations(spark, data_dir), _persons(spark, data_dir), radius)


def activated_neighbor_lists(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Per activated id, the sorted list of ids of people within ``radius``."""
    return spatial.neighbor_lists(_activations(spark, data_dir), _persons(spark, data_dir), radius)


def near_activated_ids(spark: SparkSession, data_dir: str, radius: float = RADIUS,
                       out_dir: str | None = None) -> DataFrame:
    """Ids of people within ``radius`` of any activated person, each once. Written as a text
    folder, one id per line (replacing earlier output); returns the ids read back."""
    ids = spatial.near_any(_persons(spark, data_dir), _activations(spark, data_dir), radius)
    path = output_path(spark, "near_activated_ids", out_dir)
    write_lines(ids, "id", path)
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("id"))


def approx_near_activated_count(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Number of distinct people within ``radius`` of any activated person. Near points are found
    before people, so the exact count costs little more than an estimate."""
    near = spatial.near_any(_persons(spark, data_dir), _activations(spark, data_dir), radius)
    return near.agg(F.count("id").alias("n_near"))


def filter_handshake_yes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows whose handshake flag is exactly 'yes', repeats kept."""
    return spatial.flagged(_persons(spark, data_dir), "handshake", "yes")


def handshake_contact_counts(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Each distinct row flagged handshake = 'yes' with the number of person rows within
    ``radius`` (itself and repeats included)."""
    persons = _persons(spark, data_dir)
    return spatial.neighbor_counts(persons, F.col("handshake") == F.lit("yes"), radius)


def handshake_flag_from_activations(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Every person row (repeats kept, without its own flag) marked activated = yes/no by
    whether its id occurs among activations; written as headerless CSV and read back."""
    persons = _persons(spark, data_dir).drop("handshake")
    marked = spatial.mark_members(persons, _activations(spark, data_dir), "id", "activated")
    path = output_path(spark, "handshake", out_dir)
    write_csv(marked.select(*HANDSHAKE.fieldNames()), path)
    return read_csv(spark, path, HANDSHAKE)


def activated_new_contacts(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Per activated id (with a located activation row), the number of distinct people
    within ``radius`` who are not themselves activated. Zero counts included."""
    acts = _activations(spark, data_dir)
    others = _persons(spark, data_dir).join(acts.select("id").distinct(), "id", "left_anti")
    counts = crowds.near_id_counts(acts, others, radius)
    return (spatial.located(acts).select("id").distinct().join(counts, "id", "left")
            .select(F.col("id").alias("activated_id"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_new_contacts")))


def second_degree_contacts(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """People near a direct contact of an activated person who are neither direct contacts
    nor activated, with the number of distinct direct contacts they are linked to.

    Work is kept at point level: for every point we count the distinct direct contacts
    standing near it; a person with a single point takes that count, and only people seen
    at several points are expanded to (person, contact) pairs to count exactly. The located
    people, the direct contacts and the point/contact table are each materialised once,
    because several branches read them."""
    persons = _persons(spark, data_dir)
    acts = _activations(spark, data_dir)
    pts = spatial.located(persons).select("id", "x", "y").distinct().checkpoint()
    all_pts = pts.select("x", "y").distinct()
    near = (spatial.near_point_pairs(spatial.distinct_points(acts), all_pts, radius)
            .select(F.col("px").alias("x"), F.col("py").alias("y")).distinct())
    direct = pts.join(near, ["x", "y"], "left_semi").select("id").distinct().checkpoint()
    d_pts = pts.join(direct, "id", "left_semi")
    pair_pts = spatial.near_point_pairs(d_pts.select("x", "y").distinct(), all_pts, radius)
    # (target point, direct-contact id) near each other
    point_contacts = (pair_pts.join(d_pts.withColumnRenamed("x", "cx").withColumnRenamed("y", "cy")
                                    .withColumnRenamed("id", "did"), ["cx", "cy"])
                      .select(F.col("px").alias("x"), F.col("py").alias("y"), "did").distinct()
                      .checkpoint())
    excluded = direct.unionByName(acts.select("id")).distinct()
    cand = pts.join(excluded, "id", "left_anti")
    n_pts = cand.groupBy("id").agg(F.count(F.lit(1)).alias("n_pts"))
    cand = cand.join(n_pts, "id")
    per_point = point_contacts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_links"))
    single = (cand.where(F.col("n_pts") == 1).join(per_point, ["x", "y"])
              .select("id", "n_links"))
    multi = (cand.where(F.col("n_pts") > 1).join(point_contacts, ["x", "y"])
             .select("id", "did").distinct()
             .groupBy("id").agg(F.count(F.lit(1)).alias("n_links")))
    return single.unionByName(multi).select("id", F.col("n_links").cast("bigint"))


def contact_clusters(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Connected components of the contact relation: every distinct person id with the
    smallest id of its cluster and the cluster's number of distinct ids. People without
    coordinates form clusters of one."""
    return graph.people_clusters(_persons(spark, data_dir), radius)


def contact_hop_distance(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """For every person reachable from an activated person through chains of contacts, the
    fewest hops (direct contacts are hop 1)."""
    persons = _persons(spark, data_dir)
    start = spatial.near_any(persons, _activations(spark, data_dir), radius)
    return graph.bfs_hops(start, persons, radius)


def activation_history_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activated id: first and last activation time, number of distinct activation
    events and the latest arrival time."""
    return (_activations(spark, data_dir).groupBy("id")
            .agg(F.min("activated_at").alias("first_activated_at"),
                 F.max("activated_at").alias("last_activated_at"),
                 F.count_distinct("activated_at").alias("n_events"),
                 F.max("received_at").alias("last_received_at")))


def persons_validate_quarantine(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Distinct person rows with their number of copies and a status: 'null_coordinates',
    'conflicting_id' (another distinct row has the same id) or 'ok'. 'ok' rows go once each
    to a clean table, the rest with their status to a quarantine table (Parquet)."""
    persons = _persons(spark, data_dir)
    cols = persons.columns
    rows = persons.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    status = (rows.join(per_id, "id")
              .withColumn("status",
                          F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null_coordinates"))
                          .when(F.col("_variants") > 1, F.lit("conflicting_id"))
                          .otherwise(F.lit("ok")))
              .select(*cols, "copies", "status"))
    return write_clean_and_quarantine(status, output_path(spark, "persons_validated", out_dir))


def sample_activated_exact(spark: SparkSession, data_dir: str, n: int | None = None,
                           seed: int = 7) -> DataFrame:
    """Exactly n distinct people drawn uniformly without replacement, repeatably (default n:
    a tenth of the distinct ids, rounded, at least 1)."""
    people = _persons(spark, data_dir).drop("handshake")
    if n is None:
        n = max(1, (people.select("id").distinct().count() + 5) // 10)
    return sample_exact(people, "id", n, seed)



def person_exposure_counts(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Per person id near at least one activated person: the number of distinct activated
    ids within ``radius`` (their own activation included), ranking people by exposure."""
    counts = crowds.near_id_counts(_persons(spark, data_dir), _activations(spark, data_dir), radius)
    return counts.withColumnRenamed("n", "n_activated_near")


def activation_receipt_delay(spark: SparkSession, data_dir: str, late_after_hours: int = 2) -> DataFrame:
    """Quality of the activation feed per UTC day of activation: rows, rows received more
    than ``late_after_hours`` after activation, the late share, and the approximate median
    and maximum delay in seconds."""
    acts = _activations(spark, data_dir)
    delay = F.unix_seconds("received_at") - F.unix_seconds("activated_at")
    return (acts.groupBy(utc_date("activated_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((delay > late_after_hours * 3600).cast("long")).alias("n_late"),
                 F.percentile_approx(delay, 0.5, 10_000).alias("median_delay_s"),
                 F.max(delay).alias("max_delay_s"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))



def activation_contacts_by_day(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """An epidemic curve per UTC day: new_pairs, the (activated id, person id) pairs first
    found that day (earliest activation of that id near that person), and newly_reached,
    the people first within ``radius`` of any activation that day.

    People who stand at the same points are met together, so they are counted as one group and
    never listed for each activation."""
    acts = (spatial.located(_activations(spark, data_dir)).groupBy("id", F.col("x").alias("cx"), F.col("y").alias("cy"))
            .agg(F.min("activated_at").alias("t")).checkpoint())
    members, spots = crowds.standing_groups(_persons(spark, data_dir))
    pairs = spatial.near_point_pairs(spatial.distinct_points(acts, "cx", "cy"), spatial.distinct_points(spots), radius)
    met = (pairs.join(acts, ["cx", "cy"]).join(spots.withColumnsRenamed({"x": "px", "y": "py"}), ["px", "py"])
           .groupBy("id", "group").agg(F.min("t").alias("t"))
           .groupBy("group", "t").agg(F.count(F.lit(1)).alias("n_sources"))
           .join(members.groupBy("group").agg(F.count(F.lit(1)).alias("n_people")), "group").checkpoint())
    new_pairs = met.groupBy(utc_date("t").alias("day")).agg(F.sum(F.col("n_sources") * F.col("n_people")).alias("new_pairs"))
    reached = (met.groupBy("group").agg(F.min("t").alias("t"), F.first("n_people").alias("n_people"))
               .groupBy(utc_date("t").alias("day")).agg(F.sum("n_people").alias("newly_reached")))
    return (new_pairs.join(reached, "day", "full")
            .select("day", F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs"),
                    F.coalesce("newly_reached", F.lit(0)).cast("bigint").alias("newly_reached")))


def crowded_places(spark: SparkSession, data_dir: str, radius: float = RADIUS, least: int = 10) -> DataFrame:
    """Where people crowd together, how many they are and how many of them were activated."""
    return crowds.crowded_places(_persons(spark, data_dir), _activations(spark, data_dir), radius, least)


def transmission_chains(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """Every activated id traced back, contact by contact, to where its chain of activations began."""
    return chains.transmission_chains(_activations(spark, data_dir), radius)


def exposure_notifications(spark: SparkSession, data_dir: str, radius: float = RADIUS,
                           out_dir: str | None = None) -> DataFrame:
    """Everyone who was near an activated person at the moment of activation, where they had moved
    to by then, unless already activated themselves. People with an email are written to
    ``out_dir``/notify and those without one to ``out_dir``/no_email."""
    persons = _persons(spark, data_dir)
    found = exposure.exposed(persons, read_table(spark, data_dir, "position_updates"),
                             _activations(spark, data_dir), radius)
    emails = persons.groupBy(F.col("id").alias("person_id")).agg(F.min("email").alias("email"))
    path = output_path(spark, "exposure_notifications", out_dir)
    rows = found.join(emails, "person_id").checkpoint()
    rows.where("email IS NOT NULL").write.mode("overwrite").parquet(f"{path}/notify")
    rows.where("email IS NULL").write.mode("overwrite").parquet(f"{path}/no_email")
    return rows


# --- expected-result SQL (DuckDB dialect over the input tables), used by the tests --------------

_NEAR = ("(a.x - p.x)::BIGINT * (a.x - p.x) + (a.y - p.y)::BIGINT * (a.y - p.y) <= 36")

RADIUS_PAIRS_SQL = f"""
SELECT DISTINCT a.id AS activated_id, p.id AS person_id
FROM activations a JOIN persons p ON {_NEAR}"""

NEIGHBOR_LISTS_SQL = f"""
SELECT activated_id, list(person_id ORDER BY person_id) AS neighbor_ids
FROM ({RADIUS_PAIRS_SQL}) GROUP BY activated_id"""

NEAR_ACTIVATED_IDS_SQL = f"SELECT DISTINCT p.id FROM activations a JOIN persons p ON {_NEAR}"

FILTER_HANDSHAKE_YES_SQL = "SELECT * FROM persons WHERE handshake = 'yes'"

HANDSHAKE_CONTACT_COUNTS_SQL = """
SELECT f.*, (SELECT count(*) FROM persons p
             WHERE (f.x - p.x)::BIGINT * (f.x - p.x) + (f.y - p.y)::BIGINT * (f.y - p.y) <= 36
            ) AS n_contacts
FROM (SELECT DISTINCT * FROM persons
      WHERE handshake = 'yes' AND x IS NOT NULL AND y IS NOT NULL) f"""

HANDSHAKE_FLAG_SQL = """
SELECT id, x, y, name, age, email,
       CASE WHEN id IN (SELECT id FROM activations) THEN 'yes' ELSE 'no' END AS activated
FROM persons"""

ACTIVATED_NEW_CONTACTS_SQL = f"""
SELECT c.id AS activated_id, coalesce(q.n, 0) AS n_new_contacts
FROM (SELECT DISTINCT id FROM activations WHERE x IS NOT NULL AND y IS NOT NULL) c
LEFT JOIN (SELECT a.id AS aid, count(DISTINCT p.id) AS n
           FROM activations a JOIN persons p ON {_NEAR}
           WHERE p.id NOT IN (SELECT id FROM activations) GROUP BY a.id) q ON q.aid = c.id"""

SECOND_DEGREE_CONTACTS_SQL = f"""
WITH direct AS ({NEAR_ACTIVATED_IDS_SQL}),
     d AS (SELECT * FROM persons WHERE id IN (SELECT id FROM direct))
SELECT p.id, count(DISTINCT d.id) AS n_links
FROM persons p JOIN d ON (p.x - d.x)::BIGINT * (p.x - d.x) + (p.y - d.y)::BIGINT * (p.y - d.y) <= 36
WHERE p.id NOT IN (SELECT id FROM direct) AND p.id NOT IN (SELECT id FROM activations)
GROUP BY p.id"""

APPROX_NEAR_ACTIVATED_COUNT_SQL = f"SELECT count(*) AS n_near FROM ({NEAR_ACTIVATED_IDS_SQL})"

ACTIVATION_HISTORY_SQL = """
SELECT id, min(activated_at) AS first_activated_at, max(activated_at) AS last_activated_at,
       count(DISTINCT activated_at) AS n_events, max(received_at) AS last_received_at
FROM activations GROUP BY id"""

PERSONS_VALIDATE_SQL = """
WITH r AS (SELECT id, x, y, name, age, email, handshake, count(*) AS copies
           FROM persons GROUP BY ALL),
     v AS (SELECT id, count(*) AS variants FROM r GROUP BY id)
SELECT r.*, CASE WHEN x IS NULL OR y IS NULL THEN 'null_coordinates'
                 WHEN v.variants > 1 THEN 'conflicting_id' ELSE 'ok' END AS status
FROM r JOIN v USING (id)"""

PERSON_EXPOSURE_COUNTS_SQL = f"""
SELECT person_id AS id, count(*) AS n_activated_near FROM ({RADIUS_PAIRS_SQL}) GROUP BY person_id"""

ACTIVATION_CONTACTS_BY_DAY_SQL = f"""
WITH t AS (SELECT a.id AS activated_id, p.id AS person_id, min(a.activated_at) AS t
           FROM activations a JOIN persons p ON {_NEAR} GROUP BY a.id, p.id),
     np AS (SELECT t::DATE AS day, count(*) AS new_pairs FROM t GROUP BY 1),
     nr AS (SELECT t::DATE AS day, count(*) AS newly_reached
            FROM (SELECT person_id, min(t) AS t FROM t GROUP BY person_id) GROUP BY 1)
SELECT coalesce(np.day, nr.day) AS day, coalesce(new_pairs, 0) AS new_pairs,
       coalesce(newly_reached, 0) AS newly_reached
FROM np FULL JOIN nr ON np.day = nr.day"""

EXPOSURE_NOTIFICATIONS_SQL = """
WITH moves AS (SELECT DISTINCT id, x, y, moved_at FROM position_updates WHERE x IS NOT NULL AND y IS NOT NULL),
moments AS (
  SELECT id, moved_at, lead(moved_at) OVER (PARTITION BY id ORDER BY moved_at) AS next
  FROM (SELECT DISTINCT id, moved_at FROM moves)),
places AS (
  SELECT m.id, x, y, moved_at AS since, next FROM moves m JOIN moments USING (id, moved_at)
  UNION ALL
  SELECT p.id, x, y, NULL, (SELECT min(moved_at) FROM moves m WHERE m.id = p.id) FROM persons p),
own AS (SELECT id, min(activated_at) AS at_first FROM activations GROUP BY id)
SELECT p.id AS person_id, min(a.activated_at) AS first_exposed_at, count(DISTINCT a.id) AS n_sources,
       (SELECT min(email) FROM persons e WHERE e.id = p.id) AS email
FROM places p JOIN activations a
  ON (a.x - p.x) ** 2 + (a.y - p.y) ** 2 <= 36 AND a.x BETWEEN p.x - 6 AND p.x + 6 AND a.id <> p.id
 AND (p.since IS NULL OR a.activated_at >= p.since) AND (p.next IS NULL OR a.activated_at < p.next)
LEFT JOIN own o ON o.id = p.id
WHERE p.id IN (SELECT id FROM persons) AND (o.at_first IS NULL OR o.at_first > a.activated_at)
GROUP BY p.id"""

CROWDED_PLACES_SQL = """
WITH RECURSIVE crowded AS (
  SELECT s.x, s.y FROM (SELECT DISTINCT x, y FROM persons) s
  JOIN persons p ON (s.x - p.x) ** 2 + (s.y - p.y) ** 2 <= 36
  GROUP BY s.x, s.y HAVING count(DISTINCT p.id) >= 10),
reach AS (
  SELECT x, y, x AS rx, y AS ry FROM crowded
  UNION
  SELECT r.x, r.y, c.x, c.y FROM reach r JOIN crowded c ON (r.rx - c.x) ** 2 + (r.ry - c.y) ** 2 <= 36),
places AS (SELECT x, y, min({'x': rx, 'y': ry}) AS place FROM reach GROUP BY x, y)
SELECT place.x AS x, place.y AS y, count(DISTINCT p.id) AS n_people, count(DISTINCT a.id) AS n_activated
FROM places c JOIN persons p ON (c.x - p.x) ** 2 + (c.y - p.y) ** 2 <= 36
LEFT JOIN (SELECT DISTINCT id FROM activations) a ON a.id = p.id
GROUP BY place"""

TRANSMISSION_CHAINS_SQL = """
WITH RECURSIVE cases AS (SELECT id, min(activated_at) AS t FROM activations GROUP BY id),
stood AS (SELECT DISTINCT a.id, x, y, t FROM activations a JOIN cases c ON a.id = c.id AND activated_at = t),
links AS (
  SELECT a.id, b.id AS source_id FROM stood a
  JOIN stood b ON (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 36 AND b.t < a.t
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.t DESC, b.id) = 1),
chain AS (
  SELECT id, id AS root_id, 0 AS generation FROM cases WHERE id NOT IN (SELECT id FROM links)
  UNION ALL
  SELECT l.id, root_id, generation + 1 FROM links l JOIN chain c ON l.source_id = c.id)
SELECT id, t AS activated_at, source_id, root_id, generation,
       (SELECT count(*) FROM links k WHERE k.source_id = c.id) AS n_infected
FROM cases c JOIN chain USING (id) LEFT JOIN links USING (id)"""
