-- Staged recommendations: product ids stay a list, unwrapped to hex texts.
SELECT _id.oid AS _id, list_transform(recommended_products, lambda x: x.oid) AS recommended_products,
       timezone('UTC', last_updated) AS last_updated
FROM user_recommendations
