SELECT * REPLACE (
    ifnull(
        nullif(regexp_replace(
            lower(trim(payment_type, ' ' || chr(9) || chr(13) || chr(10) || chr(160))), '[ -]+', '_', 'g'
        ), ''),
        'not_defined'
    ) AS payment_type
)
FROM stg_order_payments
