-- The profile values by which churners and stayers are compared.
-- uses: dated_members
SELECT attribute, is_churn, value
FROM (
    SELECT is_churn, city, registered_via, DATE '2017-02-28' - registered_on AS account_age
    FROM dated_members JOIN train_population USING (msno)
) UNPIVOT (value FOR attribute IN (city, registered_via, account_age))
