"""Landed JSON payloads of the ERP's API turned into typed rows.

Payloads are JSON arrays of objects (optionally wrapped in an envelope key).
Parsing is ``from_json`` into ``array<map<string,string>>`` followed by
``inline``, so records with any keys (including keys with dots such as
``INF. 1``) parse in the JVM, one payload per row, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Target field -> API key of the asset record, in the target table's order.
ASSET_FIELDS = {
    "id": "recnum", "codigo": "equipamento", "numero_serie": "serieFabricante", "descricao": "produto",
    "cod_produto": "codigo_produto", "produto": "produto", "status": "status", "situacao_os": "situacaoOS",
    "tipo_os": "tipoOS", "os_aberta": "osAberta", "os_instalacao": "osInstalacao", "ult_os": "os",
    "cliente": "nomeFantasia", "nome_fantasia": "nomeFantasia", "localizacao": "local",
    "local_contrato": "localContrato", "setor": "setor", "endereco": "endereco",
    "numero_endereco": "numero", "bairro": "bairro", "complemento": "complemento",
    "municipio": "municipio", "uf": "uf", "cep": "cep", "contrato": "contract",
    "grupo": "descricao_grupo_produto", "grupo2": "descricao_grupo_produto2", "marca": "marca",
    "modelo": "modelo", "data_instalacao": "aquisicao", "ano_fabricacao": "anoDeFabricacao",
    "termino_garantia": "termoGarantia", "nota_fiscal": "notaFiscalCompraEquip",
    "valor_compra": "valcompra", "valor_mercado": "valorMercado", "fornecedor": "fornecedor",
    "proprietario": "proprietario", "usado": "usado", "envio": "envio",
    "ult_retorno": "data_ultimo_retorno", "ip": "IpEquip", "inf1": "INF. 1", "inf2": "INF. 2",
    "inf3": "INF. 3", "inf4": "INF. 4", "inf5": "INF. 5", "inf6": "INF. 6", "inf7": "INF. 7",
    "empresa": "empresa", "filial": "filial",
}
# Fallbacks for blank fields: the record id falls back to the asset code,
# and the customer to the location.
FALLBACKS = {"id": "equipamento", "cliente": "local"}


def _opened(payloads: DataFrame, body_col: str, envelope: str | None) -> DataFrame:
    """Payloads with their ``_records`` and the ``reason`` why there are none, NULL where there are."""
    body = F.col(body_col)
    if envelope is not None:
        body = F.get_json_object(body, f"$.{envelope}")
    reason = (F.when(F.coalesce(F.trim(F.col(body_col)), F.lit("")) == "", F.lit("no text"))
               .when(F.get_json_object(F.col(body_col), "$").isNull(), F.lit("broken text"))
               .when(F.json_array_length(body).isNull(), F.lit("not a list"))
               .when(F.json_array_length(body) == 0, F.lit("empty list"))
               .when(F.from_json(body, RECORDS).isNull(), F.lit("not a list of records")))
    return payloads.withColumn("reason", reason).withColumn("_records", F.from_json(body, RECORDS))


def json_records(payloads: DataFrame, body_col: str = "body", envelope: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per record (a ``record`` map) of every payload.

    With ``envelope``, the array sits under that key of a JSON object.  Payloads
    that give no rows are those of :func:`rejected_payloads`.
    """
    opened = _opened(payloads, body_col, envelope).where(F.col("reason").isNull())
    return opened.select(*(keep or []), F.explode("_records").alias("record")).where(F.col("record").isNotNull())


def rejected_payloads(payloads: DataFrame, body_col: str = "body", envelope: str | None = None) -> DataFrame:
    """The payloads without records, as landed, with the ``reason``.

    A payload that was cut off is rejected whole, so that it can be fetched again.
    """
    return _opened(payloads, body_col, envelope).where(F.col("reason").isNotNull()).drop("_records")


def _text(m: Column, k: str) -> Column:
    return F.coalesce(F.trim(m.getItem(k)), F.lit(""))


def normalize_api_assets(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Map API asset records onto the 50 trimmed text fields of the asset table."""
    m = F.col(record_col)
    cols = []
    for target, source in ASSET_FIELDS.items():
        value = _text(m, source)
        if target in FALLBACKS:
            value = F.when(value == "", _text(m, FALLBACKS[target])).otherwise(value)
        cols.append(value.alias(target))
    return records.select(*cols)
