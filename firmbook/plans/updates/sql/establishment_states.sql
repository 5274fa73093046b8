-- The loaded row of each establishment, without a version, and each of its distinct deliveries.
SELECT * FROM load_establishments
UNION ALL BY NAME
SELECT DISTINCT * FROM typed_establishments WHERE cnpj IS NOT NULL AND entrega_id IS NOT NULL
