"""Inputs that once broke a job: very long paths, reused process ids, odd white space.  All made up."""

from srcprov.functions import paths
from srcprov.operators import trace
from srcprov.session import checkpoint_dir


def lines(spark, *text):
    return spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "trace_id bigint, line_no bigint, line string")


def test_long_path_is_parsed(spark):
    path = "/" + "a" * 4094
    events = trace.parse_trace(lines(spark, f'open("{path}", O_RDONLY) = 3<{path}>'))
    assert events.first().arg == path


def test_process_tree_ends_when_reused_ids_form_a_cycle(spark):
    events = trace.parse_trace(lines(
        spark, "[pid 100] clone(child_stack=0) = 200", "[pid 200] clone(child_stack=0) = 100")).cache()
    found = {(r.child, r.parent, r.depth) for r in trace.process_tree(events).collect()}
    assert found == {(200, 100, 2), (100, 200, 1)}
    runs = spark.createDataFrame([(1, "/src")], "trace_id bigint, base_path string")
    assert {r.cwd for r in trace.carry_cwd(events, runs, trace.completed_calls(events)).collect()} == {"/src"}


def test_checkpoint_folder_of_the_context_is_kept(spark):
    first = checkpoint_dir(spark)
    assert checkpoint_dir(spark) == first == spark.sparkContext.getCheckpointDir()
