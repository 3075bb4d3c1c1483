from quayline.llm.corpus import SHUFFLE_CLEANUP_CONF, freeing_shuffles, settle


def test_overlapping_shuffle_cleanup_contexts_restore_session_conf(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_compression_codec_applies_per_table(spark):
    zstd_df = settle(spark.range(5), codec="zstd")
    default_df = settle(spark.range(5))
    assert {path.split(".")[-2] for path in zstd_df.inputFiles()} == {"zstd"}
    assert {path.split(".")[-2] for path in default_df.inputFiles()} == {"snappy"}
    assert sorted(row.id for row in zstd_df.collect()) == [0, 1, 2, 3, 4]
