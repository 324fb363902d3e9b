-- SHA-256 key of every offers row; a null or empty retailer hashes as 'Unknown'.
SELECT seq,
       sha256(offer || '-' || CASE WHEN retailer IS NULL OR retailer = '' THEN 'Unknown'
                                   ELSE retailer END) AS offer_id
FROM offers
