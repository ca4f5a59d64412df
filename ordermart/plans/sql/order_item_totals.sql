SELECT order_id, COLUMNS('^total_')::DOUBLE, number_of_items_ordered FROM order_values
