"""Hubs are told by distinct edges: repeated rows neither make nor hide one."""

from pyspark.sql import functions as F

from kgrank.operators import graph, rank, sparse
from kgrank.session import scratch_path
from small_graphs import shuffled_rows


def star(spark, n=600):
    return spark.range(n).select(F.format_string("<urn:s%d>", "id").alias("s"), F.lit("<urn:p>").alias("p"),
                                 F.format_string("<urn:o%d>", "id").alias("o"))


def hubs(spark, triples):
    g = graph.build_walk_graph(triples, scratch_path(spark, "hubs"))
    return {r.term for r in g.entities.join(g.hot_entities(), "entity_id").collect()}


def test_repeats_leave_the_hubs_unchanged(spark):
    rows = star(spark)
    assert hubs(spark, rows) == {"<urn:p>"}
    assert hubs(spark, rows.crossJoin(spark.range(30)).drop("id")) == {"<urn:p>"}
    one = spark.range(200_000).select(F.lit("<urn:x>").alias("s"), F.lit("<urn:y>").alias("p"), F.lit("<urn:z>").alias("o"))
    assert hubs(spark, rows.unionByName(one)) == {"<urn:p>"}


def test_ranking_passes_over_a_half_written_step(spark):
    g = graph.build_walk_graph(star(spark, 40), scratch_path(spark, "half"))
    whole = {r.term: r.score for r in rank.rank_graph(g).term_scores().collect()}
    state = scratch_path(spark, "half-state")
    first = rank.rank_graph(g, state_dir=state, stop_after=1, epsilon=0.0001)
    assert first.result.steps == 1
    # A run that was killed while it wrote step 2 leaves a folder without its success mark.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{state}/step=00002-left")
    rest = {r.term: r.score for r in rank.rank_graph(g, state_dir=state).term_scores().collect()}
    assert rest.keys() == whole.keys() and all(abs(rest[k] - whole[k]) < 1e-12 for k in whole)


def test_product_with_a_hot_index_on_the_right_only(spark):
    left = spark.createDataFrame([(i, i % 50, 1.0) for i in range(100)], "i long, j long, value double")
    right = spark.range(3000).select(F.when(F.col("id") < 2500, 7).otherwise(F.col("id") % 50).cast("long").alias("i"),
                                     F.col("id").alias("j"), F.lit(2.0).alias("value"))
    got = {(r.i, r.j): r.value for r in sparse.matrix_multiply(left, right).collect()}
    cells = {(r.i, r.j): r.value for r in right.collect()}
    assert got == {(i, j): v for (k, j), v in cells.items() for i in range(100) if i % 50 == k}


def test_single_negative_zero_keeps_its_sign(spark):
    cells = spark.createDataFrame([("m", 0, 0, -0.0)], "name string, i long, j long, value double")
    one = spark.createDataFrame([(0, 0, 1.0)], "i long, j long, value double")
    r = sparse.matrix_multiply_reciprocal(one, sparse.matrix_from_cells(cells, "m")).first()
    assert r.value == float("-inf")


def crowded_matrices(spark, n=300):
    """``n`` cells in column 7 of the left matrix and in row 7 of the right one, and a few others."""
    left = spark.range(n).repartition(4).select("id", F.explode(F.array(F.lit(7).cast("long"), F.col("id") + 10)).alias("j"))
    right = left.select(F.col("j").alias("i"), F.col("id").alias("j"), F.lit(4.0).alias("value"))
    return left.select(F.col("id").alias("i"), "j", F.lit(2.0).alias("value")), right


def test_products_of_a_crowded_index_are_not_shuffled(spark):
    left, right = crowded_matrices(spark)
    product = sparse.matrix_multiply(left, right)
    got = {(r.i, r.j): r.value for r in product.collect()}
    assert got == {(i, j): 16.0 if i == j else 8.0 for i in range(300) for j in range(300)}
    assert shuffled_rows(product) < 5_000


def test_reciprocal_products_of_a_crowded_index_are_not_shuffled(spark):
    left, right = crowded_matrices(spark)
    product = sparse.matrix_multiply_reciprocal(left, right)
    got = {(r.i, r.j): r.value for r in product.collect()}
    assert got == {(i, j): 1.0 if i == j else 0.5 for i in range(300) for j in range(300)}
    assert shuffled_rows(product) < 5_000
