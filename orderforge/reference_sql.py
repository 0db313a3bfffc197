"""Reference SQL for DuckDB, stating what each report and check returns.

Each statement reads views named after the data files (``po_staging``,
``po_suppliers``, ``po_orders``, ``po_order_lines``, ``po_invoices``) and is
an independent, set-based statement of the same result as the Spark job of
the same name. The tests run both and compare rows.
"""

from __future__ import annotations

# The order key embedded in an invoice base: characters 5 to 16.
_EMBEDDED = "substring(inv_reference, 5, 12)"

_ACTIONS = f"""
    SELECT o.order_ref,
           CASE WHEN EXISTS (SELECT 1 FROM po_order_lines l
                             WHERE l.order_ref = o.order_ref AND l.inv_reference IS NULL) THEN 'To verify'
                WHEN EXISTS (SELECT 1 FROM po_invoices i
                             WHERE substring(i.inv_reference, 5, 12) = o.order_ref
                               AND upper(i.inv_status) = 'PENDING') THEN 'To follow up'
                ELSE 'OK' END AS action
    FROM (SELECT DISTINCT order_ref FROM po_orders) o
"""

_MONEY_TEXT = (
    "CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) >= 100000000 THEN '##############' "
    "ELSE lpad(format('{{:,.2f}}', CAST({x} AS DOUBLE)), 14, ' ') END"
)


def _money_text(x: str) -> str:
    return _MONEY_TEXT.format(x=x)


def _phone(x: str) -> str:
    return (
        f"CASE WHEN length({x}) = 7 THEN substr({x}, 1, 3) || '-' || substr({x}, 4, 4) "
        f"WHEN length({x}) = 8 THEN substr({x}, 1, 4) || '-' || substr({x}, 4, 5) ELSE ' ' END"
    )


_CONTACT_1 = _phone("CASE WHEN strpos(contact_number, ',') > 0 THEN split_part(contact_number, ',', 1) ELSE contact_number END")
_CONTACT_2 = _phone(
    "CASE WHEN strpos(contact_number, ',') > 0 "
    "THEN replace(substr(contact_number, strpos(contact_number, ',') + 1), ',', '') END"
)

_LABEL = "CASE WHEN inv_ref_pay IS NULL THEN inv_reference ELSE inv_reference || '.' || CAST(inv_ref_pay AS VARCHAR) END"

_STAGING = """
    SELECT nullif(order_ref, '') AS order_ref, nullif(order_date, '') AS order_date,
           nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name,
           nullif(supp_address, '') AS supp_address, nullif(supp_contact_number, '') AS supp_contact_number,
           nullif(supp_email, '') AS supp_email, nullif(order_total_amount, '') AS order_total_amount,
           nullif(order_description, '') AS order_description, nullif(order_status, '') AS order_status,
           nullif(order_line_amount, '') AS order_line_amount, nullif(invoice_reference, '') AS invoice_reference,
           nullif(invoice_date, '') AS invoice_date, nullif(invoice_status, '') AS invoice_status,
           nullif(invoice_hold_reason, '') AS invoice_hold_reason, nullif(invoice_amount, '') AS invoice_amount,
           nullif(invoice_description, '') AS invoice_description, batch_id, loaded_at
    FROM po_staging
"""

_BUILT_REFS = """
    SELECT DISTINCT order_ref AS order_key FROM stg
    WHERE order_line_amount IS NULL AND supplier_name IS NOT NULL AND order_ref IS NOT NULL
"""

ORACLE: dict[str, str] = {
    "classify_records": f"""
        WITH stg AS ({_STAGING}), k AS (
            SELECT order_ref, order_line_amount, batch_id,
                   CASE WHEN order_line_amount IS NULL THEN 'header' ELSE 'line' END AS record_type,
                   left(order_ref, 12) AS order_key
            FROM stg)
        SELECT order_ref, order_line_amount, batch_id, record_type, order_key,
               CASE WHEN record_type = 'line'
                         AND regexp_full_match(replace(order_ref, order_key || '-', ''), '[0-9]{{1,9}}')
                    THEN CAST(replace(order_ref, order_key || '-', '') AS INTEGER) END AS line_id
        FROM k
    """,
    "clean_phones": f"""
        WITH stg AS ({_STAGING})
        SELECT order_ref, batch_id, supp_contact_number,
               translate(upper(supp_contact_number), 'OSI .', '051') AS contact_number
        FROM stg
    """,
    "split_invoice_refs": f"""
        WITH stg AS ({_STAGING}), r AS (
            SELECT invoice_reference, batch_id, left(invoice_reference, 16) AS inv_base,
                   replace(invoice_reference, left(invoice_reference, 16) || '.', '') AS rest,
                   length(invoice_reference) > 16 AS longer
            FROM stg WHERE invoice_reference IS NOT NULL)
        SELECT invoice_reference, batch_id, inv_base,
               CASE WHEN longer AND regexp_full_match(rest, '[0-9]{{1,3}}') THEN CAST(rest AS INTEGER) END AS inv_ref_pay,
               (NOT longer) OR rest = '' OR regexp_full_match(rest, '[0-9]{{1,3}}') AS pay_ok
        FROM r
    """,
    "split_contacts": f"""
        SELECT supplier_id, contact_number, {_CONTACT_1} AS contact_1, {_CONTACT_2} AS contact_2
        FROM po_suppliers
    """,
    "check_not_null": """
        SELECT 'po_suppliers' AS table_name, c.column_name, c.violations FROM (
            SELECT unnest(['supplier_id','supplier_name','contact_name','address','contact_number']) AS column_name,
                   unnest([count(*) FILTER (WHERE supplier_id IS NULL), count(*) FILTER (WHERE supplier_name IS NULL),
                           count(*) FILTER (WHERE contact_name IS NULL), count(*) FILTER (WHERE address IS NULL),
                           count(*) FILTER (WHERE contact_number IS NULL)]) AS violations
            FROM po_suppliers) c
        UNION ALL
        SELECT 'po_orders', c.column_name, c.violations FROM (
            SELECT unnest(['order_ref','supplier_id']) AS column_name,
                   unnest([count(*) FILTER (WHERE order_ref IS NULL), count(*) FILTER (WHERE supplier_id IS NULL)]) AS violations
            FROM po_orders) c
        UNION ALL
        SELECT 'po_order_lines', c.column_name, c.violations FROM (
            SELECT unnest(['ord_line_seq','order_ref','order_ref_line_id']) AS column_name,
                   unnest([count(*) FILTER (WHERE ord_line_seq IS NULL), count(*) FILTER (WHERE order_ref IS NULL),
                           count(*) FILTER (WHERE order_ref_line_id IS NULL)]) AS violations
            FROM po_order_lines) c
        UNION ALL
        SELECT 'po_invoices', c.column_name, c.violations FROM (
            SELECT unnest(['inv_seq','inv_reference']) AS column_name,
                   unnest([count(*) FILTER (WHERE inv_seq IS NULL), count(*) FILTER (WHERE inv_reference IS NULL)]) AS violations
            FROM po_invoices) c
    """,
    "check_primary_key": """
        WITH s AS (SELECT supplier_id, count(*) n FROM po_suppliers WHERE supplier_id IS NOT NULL GROUP BY ALL),
             o AS (SELECT order_ref, count(*) n FROM po_orders WHERE order_ref IS NOT NULL GROUP BY ALL),
             l AS (SELECT ord_line_seq, order_ref, order_ref_line_id, count(*) n FROM po_order_lines
                   WHERE ord_line_seq IS NOT NULL AND order_ref IS NOT NULL AND order_ref_line_id IS NOT NULL GROUP BY ALL),
             i AS (SELECT inv_seq, inv_reference, count(*) n FROM po_invoices
                   WHERE inv_seq IS NOT NULL AND inv_reference IS NOT NULL GROUP BY ALL)
        SELECT 'po_suppliers' table_name, 'supplier_id' key_columns, count(*) FILTER (WHERE n > 1) duplicate_keys,
               coalesce(sum(n - 1), 0) excess_rows FROM s
        UNION ALL SELECT 'po_orders', 'order_ref', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0) FROM o
        UNION ALL SELECT 'po_order_lines', 'ord_line_seq,order_ref,order_ref_line_id', count(*) FILTER (WHERE n > 1),
               coalesce(sum(n - 1), 0) FROM l
        UNION ALL SELECT 'po_invoices', 'inv_seq,inv_reference', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0) FROM i
    """,
    "check_foreign_key": """
        SELECT 'po_orders' child_table, 'supplier_id' child_columns, 'po_suppliers' parent_table, count(*) violations
        FROM po_orders o WHERE o.supplier_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM po_suppliers s WHERE s.supplier_id = o.supplier_id)
        UNION ALL
        SELECT 'po_order_lines', 'order_ref', 'po_orders', count(*)
        FROM po_order_lines l WHERE l.order_ref IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM po_orders o WHERE o.order_ref = l.order_ref)
        UNION ALL
        SELECT 'po_order_lines', 'inv_seq,inv_reference', 'po_invoices', count(*)
        FROM po_order_lines l WHERE l.inv_seq IS NOT NULL AND l.inv_reference IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM po_invoices i WHERE i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference)
    """,
    "check_sequences": """
        WITH l AS (SELECT order_ref g, count(*) k, count(DISTINCT ord_line_seq) d, min(ord_line_seq) lo, max(ord_line_seq) hi
                   FROM po_order_lines GROUP BY order_ref),
             i AS (SELECT inv_reference g, count(*) k, count(DISTINCT inv_seq) d, min(inv_seq) lo, max(inv_seq) hi
                   FROM po_invoices GROUP BY inv_reference)
        SELECT 'po_order_lines' table_name, count(*) groups,
               count(*) FILTER (WHERE NOT (d = k AND lo = 1 AND hi = k)) broken_groups FROM l
        UNION ALL
        SELECT 'po_invoices', count(*), count(*) FILTER (WHERE NOT (d = k AND lo = 1 AND hi = k)) FROM i
    """,
    "check_invoice_line_pairing": """
        WITH lk AS (SELECT inv_seq, inv_reference, count(*) n FROM po_order_lines
                    WHERE inv_seq IS NOT NULL AND inv_reference IS NOT NULL GROUP BY ALL)
        SELECT 'invoice_without_line' rule, count(*) violations FROM po_invoices i
        WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.inv_seq = i.inv_seq AND lk.inv_reference = i.inv_reference)
        UNION ALL
        SELECT 'invoice_with_many_lines', count(*) FROM (SELECT DISTINCT inv_seq, inv_reference FROM po_invoices) i
        WHERE EXISTS (SELECT 1 FROM lk WHERE lk.inv_seq = i.inv_seq AND lk.inv_reference = i.inv_reference AND lk.n >= 2)
        UNION ALL
        SELECT 'line_without_invoice', count(*) FROM po_order_lines l
        WHERE l.inv_seq IS NOT NULL AND l.inv_reference IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM po_invoices i WHERE i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference)
    """,
    "invoice_totals": """
        SELECT inv_reference, CAST(sum(inv_amount) AS BIGINT) invoice_total, count(*) invoice_rows,
               count(DISTINCT inv_ref_pay) instalments
        FROM po_invoices GROUP BY inv_reference
    """,
    "order_action_status": _ACTIONS,
    "order_action_counts": f"""
        WITH a AS ({_ACTIONS})
        SELECT x.action, count(a.order_ref) orders
        FROM (VALUES ('To verify'), ('To follow up'), ('OK')) x(action) LEFT JOIN a ON a.action = x.action
        GROUP BY x.action
    """,
    "order_invoice_list": f"""
        WITH lab AS (
            SELECT DISTINCT l.order_ref, {_LABEL.replace('inv_reference', 'i.inv_reference').replace('inv_ref_pay', 'i.inv_ref_pay')} AS label
            FROM po_order_lines l JOIN po_invoices i ON i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference)
        SELECT o.order_ref, (SELECT string_agg(label, ',' ORDER BY label) FROM lab WHERE lab.order_ref = o.order_ref) invoice_refs
        FROM (SELECT DISTINCT order_ref FROM po_orders) o
    """,
    "supplier_action_summary": f"""
        WITH a AS ({_ACTIONS}), p AS (SELECT DISTINCT supplier_id, order_ref FROM po_orders)
        SELECT p.supplier_id, count(*) orders,
               count(*) FILTER (WHERE a.action = 'To verify') to_verify,
               count(*) FILTER (WHERE a.action = 'To follow up') to_follow_up,
               count(*) FILTER (WHERE a.action = 'OK') ok
        FROM p LEFT JOIN a ON a.order_ref IS NOT DISTINCT FROM p.order_ref
        GROUP BY p.supplier_id
    """,
    "order_invoice_status_counts": f"""
        WITH c AS (SELECT {_EMBEDDED} order_ref,
                          count(*) FILTER (WHERE upper(inv_status) = 'PAID') paid,
                          count(*) FILTER (WHERE upper(inv_status) = 'PENDING') pending,
                          count(*) FILTER (WHERE inv_status IS NULL OR upper(inv_status) NOT IN ('PAID', 'PENDING')) other
                   FROM po_invoices GROUP BY 1)
        SELECT o.order_ref, coalesce(c.paid, 0) paid, coalesce(c.pending, 0) pending, coalesce(c.other, 0) other
        FROM (SELECT DISTINCT order_ref FROM po_orders) o LEFT JOIN c ON c.order_ref = o.order_ref
    """,
    "top_orders_by_total": """
        SELECT CAST(row_number() OVER w AS INTEGER) position, o.order_ref, upper(s.supplier_name) supplier_name,
               CAST(o.total_amount AS BIGINT) order_total, o.ord_status
        FROM po_orders o JOIN po_suppliers s ON s.supplier_id = o.supplier_id
        WINDOW w AS (ORDER BY o.total_amount DESC NULLS FIRST, o.order_ref ASC NULLS FIRST, o.supplier_id,
                     o.order_date NULLS FIRST, s.supplier_name NULLS FIRST, o.ord_status NULLS FIRST)
        QUALIFY row_number() OVER w <= 10
    """,
    "nth_highest_order_per_supplier": """
        SELECT supplier_id, order_ref, CAST(total_amount AS BIGINT) order_total FROM po_orders
        QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY total_amount DESC NULLS FIRST, order_ref NULLS FIRST) = 3
    """,
    "supplier_order_totals": f"""
        WITH g AS (
            SELECT s.supplier_name, s.contact_name, s.contact_number, count(*) total_orders,
                   CAST(sum(o.total_amount) AS BIGINT) order_total
            FROM po_orders o JOIN po_suppliers s ON s.supplier_id = o.supplier_id
            WHERE o.order_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'
            GROUP BY ALL)
        SELECT supplier_name, contact_name, contact_number, {_CONTACT_1} contact_1, {_CONTACT_2} contact_2,
               total_orders, order_total, {_money_text('order_total')} order_total_text
        FROM g
    """,
    "supplier_order_totals_with_idle": f"""
        WITH grp AS (SELECT DISTINCT supplier_name, contact_name, contact_number FROM po_suppliers),
             agg AS (
            SELECT s.supplier_name, s.contact_name, s.contact_number, count(*) total_orders,
                   CAST(sum(o.total_amount) AS BIGINT) order_total
            FROM po_orders o JOIN po_suppliers s ON s.supplier_id = o.supplier_id
            WHERE o.order_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'
            GROUP BY ALL)
        SELECT grp.supplier_name, grp.contact_name, grp.contact_number,
               {_CONTACT_1.replace('contact_number', 'grp.contact_number')} contact_1,
               {_CONTACT_2.replace('contact_number', 'grp.contact_number')} contact_2,
               coalesce(agg.total_orders, 0) total_orders, agg.order_total
        FROM grp LEFT JOIN agg ON agg.supplier_name IS NOT DISTINCT FROM grp.supplier_name
            AND agg.contact_name IS NOT DISTINCT FROM grp.contact_name
            AND agg.contact_number IS NOT DISTINCT FROM grp.contact_number
    """,
    "supplier_monthly_order_totals": """
        SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, s.supplier_name, s.contact_name,
               s.contact_number, count(*) total_orders, CAST(sum(o.total_amount) AS BIGINT) order_total
        FROM po_orders o JOIN po_suppliers s ON s.supplier_id = o.supplier_id
        WHERE o.order_date IS NOT NULL
        GROUP BY ALL
    """,
    "supplier_spend_by_quarter": """
        WITH spend AS (
            SELECT CAST(date_trunc('quarter', o.order_date) AS DATE) AS quarter_start, s.supplier_name, s.contact_name,
                   s.contact_number, count(*) total_orders, CAST(sum(o.total_amount) AS BIGINT) order_total
            FROM po_orders o JOIN po_suppliers s ON s.supplier_id = o.supplier_id
            WHERE o.order_date IS NOT NULL
            GROUP BY ALL
        )
        SELECT a.*, b.order_total AS previous_total, a.order_total - b.order_total AS change,
               CAST(a.order_total - b.order_total AS DOUBLE) / nullif(abs(b.order_total), 0) AS change_ratio
        FROM spend a LEFT JOIN spend b
          ON b.quarter_start = a.quarter_start - INTERVAL 3 MONTH
         AND b.supplier_name IS NOT DISTINCT FROM a.supplier_name
         AND b.contact_name IS NOT DISTINCT FROM a.contact_name
         AND b.contact_number IS NOT DISTINCT FROM a.contact_number
    """,
    "repeated_invoice_labels": f"""
        SELECT {_LABEL} label, count(*) rows, CAST(sum(inv_amount) AS BIGINT) amount_sum
        FROM po_invoices GROUP BY 1 HAVING count(*) >= 2
    """,
    "follow_up_worklist": f"""
        SELECT {_EMBEDDED} order_ref, {_LABEL} label, inv_seq, inv_date, inv_amount, inv_hold_reason
        FROM po_invoices
        WHERE upper(inv_status) = 'PENDING' AND {_EMBEDDED} IN (SELECT order_ref FROM po_orders WHERE order_ref IS NOT NULL)
    """,
    "uninvoiced_lines": """
        SELECT order_ref, ord_line_seq, order_ref_line_id, line_status, line_amount FROM po_order_lines
        WHERE inv_reference IS NULL AND order_ref IN (SELECT order_ref FROM po_orders WHERE order_ref IS NOT NULL)
    """,
    "staging_duplicate_rows": """
        SELECT order_ref, count(*) copies, count(DISTINCT batch_id) batches, min(batch_id) first_batch,
               max(batch_id) last_batch
        FROM po_staging
        GROUP BY order_ref, order_date, supplier_name, supp_contact_name, supp_address, supp_contact_number,
                 supp_email, order_total_amount, order_description, order_status, order_line_amount,
                 invoice_reference, invoice_date, invoice_status, invoice_hold_reason, invoice_amount,
                 invoice_description
        HAVING count(*) >= 2
    """,
    "orphan_lines": f"""
        WITH stg AS ({_STAGING}), refs AS ({_BUILT_REFS})
        SELECT order_ref, left(order_ref, 12) order_key, batch_id, invoice_reference FROM stg
        WHERE order_line_amount IS NOT NULL
          AND (order_ref IS NULL OR left(order_ref, 12) NOT IN (SELECT order_key FROM refs))
    """,
    "misread_headers": f"""
        WITH stg AS ({_STAGING})
        SELECT order_ref, CAST(length(order_ref) AS INTEGER) ref_length, batch_id, supplier_name IS NOT NULL has_supplier
        FROM stg WHERE order_line_amount IS NULL AND order_ref IS NOT NULL AND length(order_ref) <> 12
    """,
    "supplier_name_conflicts": f"""
        WITH stg AS ({_STAGING}),
             t AS (SELECT DISTINCT supplier_name, supp_contact_name, supp_address,
                          translate(upper(supp_contact_number), 'OSI .', '051') cn, supp_email FROM stg),
             tc AS (SELECT supplier_name, count(*) tuples FROM t WHERE supplier_name IS NOT NULL
                    GROUP BY 1 HAVING count(*) >= 2),
             h AS (SELECT supplier_name, count(*) header_rows FROM stg
                   WHERE order_line_amount IS NULL AND supplier_name IS NOT NULL GROUP BY 1)
        SELECT tc.supplier_name, tc.tuples, coalesce(h.header_rows, 0) header_rows,
               coalesce(h.header_rows, 0) * tc.tuples - coalesce(h.header_rows, 0) extra_orders
        FROM tc LEFT JOIN h ON h.supplier_name = tc.supplier_name
    """,
    "late_lines": f"""
        WITH stg AS ({_STAGING}),
             h AS (SELECT order_ref order_key, min(batch_id) header_batch FROM stg
                   WHERE order_line_amount IS NULL AND order_ref IS NOT NULL GROUP BY 1)
        SELECT l.order_ref, left(l.order_ref, 12) order_key, h.header_batch, l.batch_id line_batch,
               l.batch_id - h.header_batch lag
        FROM stg l JOIN h ON h.order_key = left(l.order_ref, 12)
        WHERE l.order_line_amount IS NOT NULL AND l.batch_id <> h.header_batch
    """,
    "match_mistyped_lines": f"""
        WITH stg AS ({_STAGING}), refs AS ({_BUILT_REFS}),
             heads AS (SELECT DISTINCT supplier_name, order_ref ref FROM stg
                       WHERE order_line_amount IS NULL AND length(order_ref) = 12),
             orphans AS (SELECT order_ref, batch_id, supplier_name, regexp_replace(order_ref, '-[^-]*$', '') typed_key FROM stg
                         WHERE order_line_amount IS NOT NULL AND left(order_ref, 12) NOT IN (SELECT order_key FROM refs)),
             found AS (SELECT o.supplier_name, o.typed_key, count(*) n, min(ref) ref
                       FROM (SELECT DISTINCT supplier_name, typed_key FROM orphans) o
                       JOIN heads h ON h.supplier_name = o.supplier_name AND damerau_levenshtein(ref, typed_key) = 1
                       GROUP BY ALL)
        SELECT o.order_ref, o.batch_id, o.typed_key, coalesce(n, 0) candidates, CASE WHEN n = 1 THEN ref END matched_order
        FROM orphans o LEFT JOIN found f ON f.supplier_name = o.supplier_name AND f.typed_key = o.typed_key
    """,
    "supplier_history": f"""
        WITH stg AS ({_STAGING}),
             r AS (SELECT supplier_name, batch_id, supp_contact_name contact_name, supp_address address,
                          translate(upper(supp_contact_number), 'OSI .', '051') contact_number, supp_email email,
                          order_line_amount IS NULL header
                   FROM stg WHERE supplier_name IS NOT NULL),
             c AS (SELECT supplier_name, batch_id, contact_name, address, contact_number, email, count(*) n FROM r GROUP BY ALL),
             held AS (SELECT * FROM c QUALIFY 1 = row_number() OVER (PARTITION BY supplier_name, batch_id ORDER BY n DESC,
                          contact_name NULLS FIRST, address NULLS FIRST, contact_number NULLS FIRST, email NULLS FIRST)),
             marked AS (SELECT *, coalesce(row(contact_name, address, contact_number, email) IS DISTINCT FROM
                          lag(row(contact_name, address, contact_number, email)) OVER w, true) OR lag(batch_id) OVER w IS NULL begins
                        FROM held WINDOW w AS (PARTITION BY supplier_name ORDER BY batch_id)),
             v AS (SELECT supplier_name, batch_id valid_from,
                          lead(batch_id) OVER (PARTITION BY supplier_name ORDER BY batch_id) - 1 valid_to,
                          contact_name, address, contact_number, email FROM marked WHERE begins)
        SELECT v.*, (SELECT count(*) FROM r WHERE header AND r.supplier_name = v.supplier_name AND r.batch_id >= valid_from
                     AND (valid_to IS NULL OR r.batch_id <= valid_to)) orders
        FROM v
    """,
    "supplier_busiest_30_days": """
        WITH o AS (SELECT supplier_id, order_date, coalesce(total_amount, 0) total FROM po_orders WHERE order_date IS NOT NULL),
             p AS (SELECT d.supplier_id, d.order_date first_day, count(*) orders, CAST(sum(total) AS BIGINT) order_total
                   FROM (SELECT DISTINCT supplier_id, order_date FROM o) d
                   JOIN o ON o.supplier_id = d.supplier_id AND o.order_date BETWEEN d.order_date AND d.order_date + 29
                   GROUP BY ALL)
        SELECT supplier_id, first_day, first_day + 29 last_day, orders, order_total FROM p
        QUALIFY 1 = row_number() OVER (PARTITION BY supplier_id ORDER BY order_total DESC, first_day)
    """,
    "supplier_spend_levels": """
        WITH o AS (SELECT supplier_id, year(order_date) AS year, quarter(order_date) AS quarter, month(order_date) AS month,
                          total_amount FROM po_orders)
        SELECT concat_ws(',', CASE WHEN grouping(supplier_id) = 0 THEN 'supplier' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
                         CASE WHEN grouping(quarter) = 0 THEN 'quarter' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
               supplier_id, year, quarter, month, count(*) orders, CAST(sum(total_amount) AS BIGINT) order_total
        FROM o
        GROUP BY GROUPING SETS ((supplier_id, year, quarter, month), (supplier_id, year, quarter), (supplier_id, year), (supplier_id),
                                (year, quarter, month), (year, quarter), (year), ())
    """,
}
