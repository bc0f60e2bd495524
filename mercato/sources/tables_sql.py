"""Reference SQL (DuckDB) for the clean tables in :mod:`mercato.sources.tables`."""

LOAD_PURCHASES_SQL = """
SELECT DISTINCT order_id, customer_id, lower(order_status) AS order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM purchases
"""

LOAD_BUYERS_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM buyers
"""

LOAD_PURCHASE_UNITS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM purchase_units
"""

LOAD_CATALOG_SQL = """
SELECT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM catalog
"""

LOAD_MERCHANTS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM merchants
"""
