"""Enveloped purchase messages (envelopes and ids made up for the tests)."""

from pyspark.sql import functions as F

from flatstream.operators import purchases as pu
from helpers import records

ENV = "$" + "0" * 36 + "ab:"


def _extract(spark, payloads):
    df = records(spark, payloads).withColumn("payload", F.col("msg_value"))
    out = pu.extract_records(df).orderBy("kafka_offset")
    return [(r._found, r.rowkey, r.id_compra, r.id_compra_entrega, r.id_frete_entrega_tipo) for r in out.collect()]


def test_envelope_is_cut_by_characters():
    assert len(ENV) == 40


def test_strip_and_cap(spark):
    body = '{"Compra":{"IdCompra":1,"IdCompraEntrega":2,"IdFreteEntregaTipo":3,"rowkey":4}}'
    long_body = '{"n":"' + "x" * 1000 + '"}'
    df = records(spark, [ENV + body, ENV + long_body, "short"])
    out = df.select(pu.strip_envelope(F.col("msg_value")).alias("p"),
                    pu.strip_envelope(F.col("msg_value"), cap=560).alias("c")).collect()
    assert out[0].p == body and out[2].p == ""
    assert out[1].p == long_body and len(out[1].c) == 560
    parsed = [r.ok for r in df.select(pu.parses_as_object(pu.strip_envelope(F.col("msg_value"), cap=560)).alias("ok")).collect()]
    assert parsed == [True, False, False]


def test_record_found_at_any_depth_last_match_wins(spark):
    one = '{"Compra":{"IdCompra":1,"IdCompraEntrega":2,"IdFreteEntregaTipo":3,"rowkey":4}}'
    nested = ('{"Lote":[{"Compra":{"IdCompra":1,"IdCompraEntrega":1,"IdFreteEntregaTipo":1,"rowkey":1}},'
              '{"Compra":{"IdCompra":9,"IdCompraEntrega":8,"IdFreteEntregaTipo":7,"rowkey":6}}]}')
    missing = '{"Compra":{"IdCompra":1,"IdCompraEntrega":2,"rowkey":4}}'
    too_big = '{"Compra":{"IdCompra":3000000000,"IdCompraEntrega":2,"IdFreteEntregaTipo":3,"rowkey":4}}'
    text_id = '{"Compra":{"IdCompra":"1","IdCompraEntrega":2,"IdFreteEntregaTipo":3,"rowkey":4}}'
    got = _extract(spark, [one, nested, missing, too_big, text_id, "not json", '{"other":1}'])
    assert got[0] == (True, 4, 1, 2, 3)
    assert got[1] == (True, 6, 9, 8, 7)
    assert [g[0] for g in got[2:]] == [False] * 5
