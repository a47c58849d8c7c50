"""Business codes of the rental ERP and the predicates built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentflow.functions.text import ColumnOrName, _col, decode, upper_contains

# Contract status codes.
APPROVED = "3"
# Movement directions: a send to the customer and a return from them.
SEND, RETURN = "E", "R"

# Display labels of contract status codes (3 approved, 4 rejected, 5 closed).
CONTRACT_STATUS_LABELS = {"3": "Aprovado", "4": "Reprovado", "5": "Encerrado"}
# Display labels of movement directions.
SEND_LABEL, RETURN_LABEL = "Envio", "Retorno"
# Yes / no labels of the settled flag, and the label for invoices without a contract.
YES, NO = "Sim", "Não"
NO_CONTRACT = "Sem contrato"
NO_TYPE = "Sem tipo"
NO_SELLER = "Sem vendedor"
TOTAL = "TOTAL"


def approved(status: ColumnOrName = "status") -> Column:
    """Contract is approved: trimmed status '3'.  Term dates are not checked."""
    return F.coalesce(F.trim(_col(status)) == APPROVED, F.lit(False))


def retired(status: ColumnOrName = "status") -> Column:
    """Asset status mentions INATIV in any case.  NULL status is not retired."""
    return upper_contains(status, "INATIV")


def not_retired(status: ColumnOrName = "status") -> Column:
    return ~retired(status)


def marked_rented(status: ColumnOrName = "status") -> Column:
    """Asset status mentions INDISPON (unavailable, i.e. out on rent)."""
    return upper_contains(status, "INDISPON")


def on_rent(status: ColumnOrName, direction: ColumnOrName) -> Column:
    """Marked rented, not retired, and the last movement was a send."""
    return marked_rented(status) & not_retired(status) & F.coalesce(_col(direction) == SEND, F.lit(False))


def inconsistent(status: ColumnOrName, last_direction: ColumnOrName) -> Column:
    """Two-sided check: rented but last returned, or not rented but last sent.

    An asset that never moved is consistent.
    """
    d = _col(last_direction)
    rented = marked_rented(status)
    return F.coalesce((rented & (d == RETURN)) | (~rented & (d == SEND)), F.lit(False))


def direction(c: ColumnOrName = "direction") -> Column:
    """Movement direction with variants such as ' E' and 'e' normalised."""
    return F.upper(F.trim(_col(c)))


def is_settled(flag: ColumnOrName = "settled") -> Column:
    """Invoice is settled when its trimmed flag is exactly 'S'; NULL is open."""
    return F.coalesce(F.trim(_col(flag)) == "S", F.lit(False))


def is_paid(batch: ColumnOrName = "payment_batch") -> Column:
    """Payable is paid when its payment batch is above 0; NULL is unpaid."""
    return F.coalesce(_col(batch) > 0, F.lit(False))


def is_open_payable(batch: ColumnOrName = "payment_batch") -> Column:
    """Payable still to pay: its payment batch is 0 or NULL."""
    return F.coalesce(_col(batch), F.lit(0)) == 0


def contract_status_label(status: ColumnOrName = "status") -> Column:
    """Label of a contract status; an unknown code shows as the code."""
    return decode(status, CONTRACT_STATUS_LABELS, _col(status))


def direction_label(d: ColumnOrName = "direction") -> Column:
    """'Envio' for a send, 'Retorno' for anything else."""
    return F.when(_col(d) == SEND, F.lit(SEND_LABEL)).otherwise(F.lit(RETURN_LABEL))


def numeric_code(c: ColumnOrName) -> Column:
    """A text code as a number for ordering, of any length; codes that are not all digits count as 0.

    Without leading zeros a longer number is larger, and equal lengths compare as text.
    """
    code = F.trim(_col(c))
    digits = F.when(code.rlike(r"^[0-9]+\z"), F.regexp_replace(code, "^0+", "")).otherwise(F.lit(""))
    return F.struct(F.length(digits).alias("length"), digits.alias("digits"))
