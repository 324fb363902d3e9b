-- Offers with a missing or empty retailer set to 'not retailer specific'.
SELECT offer, CASE WHEN retailer IS NULL OR retailer = '' THEN 'not retailer specific' ELSE retailer END AS retailer, brand, seq
FROM offers
