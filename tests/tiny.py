"""A synthetic dataset of seven orders, small enough to compute expected results by hand."""

from pathlib import Path

SOURCES = {
    "raw_customers": """\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c2,u2,13023,santa barbara d'oeste,sp
c1,u1,01001,são paulo,sp
c1,u1,01001,são paulo,sp
" c2 ",u9,99999,zzz,rj
c3,u1,20040,mogi-guacu,rj
,u4,30110,belo horizonte,mg
""",
    "raw_sellers": """\
\ufeffSeller ID,seller-zip-code-prefix,seller_city,seller_state
s2,04195, curitiba ,pr
s1,13844,campinas,sp
""",
    "raw_products": """\
product_id,product_category_name
p1,cama_mesa_banho
p2,NA
p3,casa_conforto_2
""",
    "raw_orders": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,\
order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2017-01-01 10:00:00,2017-01-01 11:00:00,2017-01-02 09:00:00,2017-01-07 15:00:00,2017-01-10 00:00:00
o2,c2,canceled,2017-01-02 10:00:00,2017-01-02 11:00:00,2017-01-03 09:00:00,2017-01-07 15:00:00,2017-01-10 00:00:00
o3,c3,shipped,2017-10-15 00:30:00,2017-10-15 11:00:00,2017-10-16 09:00:00,,2017-10-20 00:00:00
o4,c1,unavailable,2018-12-31 23:59:59,,,,2019-01-10 00:00:00
o5,c2,canceled,2017-05-05 10:00:00,,,,2017-05-20 00:00:00
o6,c3,approved,2017-06-06 10:00:00,2017-06-06 11:00:00,,,2017-06-20 00:00:00
o7,c1,shipped,2017-01-02 12:00:00,2017-01-02 13:00:00,2017-01-03 09:00:00,not-a-date,2017-01-10 00:00:00
""",
    "raw_order_items": """\
order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2017-01-03 00:00:00,10.00,2.00
o1,2,p1,s1,2017-01-03 00:00:00,10.00,2.00
o1,3,p2,s2,2017-01-03 00:00:00,30.00,6.00
o2,1,p3,s1,2017-01-03 00:00:00,20.00,5.00
o2,1,p3,s1,2017-01-03 00:00:00,20.0,5
o3,1,p9,s9,2017-10-16 00:00:00,15.50,1.00
o4,1,p1,s2,2019-01-02 00:00:00,5.00,0.00
o6,1,p1,s1,2017-06-08 00:00:00,7.00,1.00
o7,1,p2,s2,2017-01-03 00:00:00,8.00,1.00
""",
    "raw_payments": """\
order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,2,40.00
o1,2,voucher,1,10.00
o1,3,voucher,1,10.00
o2,1,boleto,1,25.00
o3,1,,1,16.50
o4,1,credit_card,1,5.00
o5,1,debit_card,1,99.00
o7,1,boleto,1,9.00
""",
}


def write_sources(output_dir: Path, **overrides: str | None) -> str:
    """Write the source CSV files. ``overrides`` replaces a source's contents, or omits the file if ``None``."""
    output_dir.mkdir(parents=True)
    for name, csv_text in (SOURCES | overrides).items():
        if csv_text is not None:
            (output_dir / f"{name}.csv").write_text(csv_text, "utf-8")
    return str(output_dir)
