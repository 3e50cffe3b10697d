SELECT category_id, category, required_qty, unit, is_extra FROM basket_categories
