"""Find all word pairs at edit distance 1 by traversing a trie stored as a table.

A search state is (word, position, node, edits): the word's prefix up to ``position`` matches the
path to ``node`` with that many edits. At each level, states are joined with their nodes' outgoing
edges. A state that reaches a leaf with one edit is a match. Three things keep the frontier small:

* A single edit leaves one half of a word intact (Mihov and Schulz, 2004). Words are searched both
  forward and reversed, starting at the midpoint to skip the top levels, where fan-out is high.
* There is one trie per word length. A word searches its own trie for substitutions and the next
  shorter one for deletions; an insertion is a deletion from the other word of the pair.
* Paths are compressed, so the number of levels depends on branch points rather than word length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.rows import skewed_lookup_join
from tallycast.operators.concurrency import union_all
from tallycast.sources.scratch import shuffle_cleanup, rewritable, stored


def find_one_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return ``(word, neighbour)`` pairs, in both orders, for distinct non-empty ``word`` values.

    Neighbours differ by one inserted, deleted or substituted code point, so their number is bounded
    by alphabet size and word length. Every level is materialised, so losing an executor recomputes
    at most one level.
    """
    spark, pair_dfs = words.sparkSession, []
    is_terminal = F.length("node.path") == F.col("node.length")
    pair_cols = [
        _reverse_if(F.col(name), F.col("node.is_backward"))
        for name in ("word", "node.path")
    ]
    states = _initial_states(words)
    with rewritable(spark) as store_states, rewritable(
        spark
    ) as store_edges, shuffle_cleanup(spark):
        while not (pair_dfs and states.isEmpty()):
            states = store_states(
                _advance_states(states, store_edges(_build_child_edges(states)))
            )
            pair_dfs.append(
                stored(states.filter(is_terminal).select(*pair_cols).toDF("a", "b"))
            )
            states = states.filter(~is_terminal)
    pairs = union_all(pair_dfs)
    return pairs.union(pairs.select("b", "a")).distinct().toDF("word", "neighbour")


def _reverse_if(text: Column, is_backward: Column) -> Column:
    return F.when(is_backward, F.reverse(text)).otherwise(text)


def _initial_states(words: DataFrame) -> DataFrame:
    """Start each word at the midpoint of four tries. A node is keyed by its trie and ``path``."""
    word_length = F.length("word")
    midpoint = F.shiftright("length", 1)
    node = F.struct("is_backward", "length", F.left("word", midpoint).alias("path"))
    return (
        words.select(
            "word", F.explode(F.array(word_length, word_length - 1)).alias("length")
        )
        .filter("length > 0")
        .withColumn("is_backward", F.explode(F.lit([False, True])))
        .withColumn("word", _reverse_if(F.col("word"), F.col("is_backward")))
        .select(
            "word",
            midpoint.alias("position"),
            node.alias("node"),
            F.lit(0).alias("edits"),
        )
    )


def _build_child_edges(states: DataFrame) -> DataFrame:
    """Build one level of the edge table: each node's outgoing edges and state count (``n_rows``).

    A node's subtree holds the words that reached it in their own trie with no edits. Words with the
    same next character share an edge, whose ``label`` is the common prefix of their min and max
    suffixes.
    """
    in_subtree = (F.col("edits") == 0) & (F.length("word") == F.col("node.length"))
    suffix = F.when(in_subtree, F.substr("word", F.col("position") + 1))
    edge = F.struct(
        _common_prefix(F.col("first"), F.col("last")).alias("label"), "n_words"
    )
    return (
        states.groupBy("node", F.left(suffix, F.lit(1)))
        .agg(
            F.min(suffix).alias("first"),
            F.max(suffix).alias("last"),
            F.count(suffix).alias("n_words"),
            F.count("*").alias("n_rows"),
        )
        .groupBy(F.col("node").alias("key"))
        .agg(
            F.collect_list(F.when(F.col("n_words") > 0, edge)).alias("value"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(F.size("value") > 0)
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow every edge that keeps a state within one edit. Hot nodes are salted to limit skew."""
    label, edits = F.col("edge.label"), F.col("edits")
    path = F.concat("node.path", label)
    # 1 while a word searching the shorter trie has yet to apply its deletion, otherwise 0.
    length_diff = (
        F.length("word")
        - F.col("position")
        - F.col("node.length")
        + F.length("node.path")
    )

    def next_chars(n_chars: Column) -> Column:
        return F.substr("word", F.col("position") + 1, n_chars)

    can_defer_edit = (length_diff == 0) | (F.length(path) < F.col("node.length"))
    is_match = (next_chars(F.length(label)) == label) & can_defer_edit
    is_edit = (edits == 0) & (
        F.levenshtein(next_chars(F.length(label) + length_diff), label, 1) == 1
    )
    is_self_match = (edits == 0) & (length_diff == 0) & (F.col("edge.n_words") == 1)
    return (
        skewed_lookup_join(
            states, F.col("node"), edges, "edges", spread_by=F.col("word")
        )
        .withColumn("edge", F.explode("edges"))
        .filter(F.when(is_match, ~is_self_match).otherwise(is_edit))
        .select(
            "word",
            (
                F.col("position")
                + F.length(label)
                + F.when(is_match, 0).otherwise(length_diff)
            ),
            F.col("node").withField("path", path),
            F.when(is_match, edits).otherwise(1),
        )
        .toDF(*states.columns)
    )


def _common_prefix(first: Column, last: Column) -> Column:
    """Return the longest common prefix of two equal-length strings."""
    char_matches = F.zip_with(
        F.split(first, ""), F.split(last, ""), lambda a, b: a == b
    )
    prefix_length = F.array_position(char_matches, False) - 1
    return F.when(first == last, first).otherwise(
        F.left(first, prefix_length.cast("int"))
    )
