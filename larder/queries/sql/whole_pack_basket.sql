WITH eligible AS (
    SELECT * FROM stored_products JOIN basket_categories USING (category_id)
    WHERE isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0
), sized AS (
    SELECT *, round(1000 * required_qty)::BIGINT AS need,
           round(1000 * try_cast(regexp_extract(pack_label, '^[0-9]+(\.[0-9]+)?') AS DOUBLE))
               ::BIGINT AS size
    FROM eligible
), picks AS (
    SELECT shop_id, category, product_id, ceil(need / size)::BIGINT AS packs,
           packs * round(100 * price)::BIGINT AS cost_cents, packs * size - need AS surplus
    FROM sized WHERE size >= 1 AND need >= 1
    QUALIFY row_number() OVER (PARTITION BY shop_id, category ORDER BY cost_cents, product_id) = 1
)
SELECT *, (sum(cost_cents) OVER (PARTITION BY shop_id))::BIGINT AS basket_cents FROM picks
