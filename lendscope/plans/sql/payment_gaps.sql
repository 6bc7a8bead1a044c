-- Per payment row: days paid late and amount short.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS days_late, AMT_INSTALMENT - AMT_PAYMENT AS amount_short
FROM installments_payments
