-- Carts with a product incident on any item.
SELECT DISTINCT cart_id FROM cart_product WHERE len(incident_ids) > 0
