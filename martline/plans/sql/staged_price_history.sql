-- Staged price histories: ids unwrapped, price changes as compact JSON text
-- with UTC millisecond times ending in Z; null fields left out.
SELECT _id.oid AS _id, product_id.oid AS product_id,
       CASE WHEN price_changes IS NULL THEN NULL ELSE
         '[' || array_to_string(list_transform(price_changes, lambda x:
             CASE WHEN x IS NULL THEN 'null' ELSE
               '{' || concat_ws(',',
                   CASE WHEN x.price IS NOT NULL THEN '"price":' || CAST(x.price AS VARCHAR) END,
                   CASE WHEN x.date IS NOT NULL
                        THEN '"date":"' || strftime(timezone('UTC', x.date), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END
               ) || '}' END), ',') || ']'
       END AS price_changes,
       current_price, currency
FROM price_history
